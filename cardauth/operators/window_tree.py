"""The anchored window that enters each chunk of a hot account's history.

Each start of an anchored window depends on the one before, so a chunk can't be scanned
before its entering window is known. What a chunk does to *any* entering window can be
said beforehand, though, in a short table. A window that enters starts within the last
``interval`` before the latest time so far. It restarts at the first new latest time that
reaches its end, and all that follows from there is the same for every window that
restarts there. So a chunk's summary holds one entry per time at which an entering window may
restart, with the window that leaves the chunk in that case.

Summaries of neighbouring chunks combine into one of the same form. They are merged in a
tree, ``FAN_IN`` at a time, and the entering windows are then handed down the same tree.
A task thus holds at most ``FAN_IN`` summaries, however many chunks an account has. A
summary has at most as many entries as there are different transaction times within one
interval (two, where a saved window comes in), plus one: with times in milliseconds and two
minutes, 240,001 entries of 24 bytes.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FAN_IN = 16

NO_TIMES = np.zeros(0, np.int64)
SUMMARY = pa.schema(
    [
        ("account_id", pa.string()),
        ("node", pa.int64()),
        ("latest_end", pa.int64()),
        ("transactions", pa.int64()),
        ("new_start", pa.int64()),
        ("new_count", pa.int64()),
        ("restarts", pa.list_(pa.int64())),
        ("starts", pa.list_(pa.int64())),
        ("counts", pa.list_(pa.int64())),
    ]
)
SUMMARY_DDL = (
    "account_id string, node long, latest_end long, transactions long, new_start long, new_count long, "
    "restarts array<long>, starts array<long>, counts array<long>"
)
ENTERING = pa.schema(
    [("account_id", pa.string()), ("node", pa.int64()), ("start", pa.int64()), ("count", pa.int64())]
)
ENTERING_DDL = "account_id string, node long, start long, count long"


class Summary(NamedTuple):
    """What a stretch of an account's transactions does to the window that enters it.

    A window that ends by ``restarts[i]``, but not by the one before, leaves as
    ``(starts[i], counts[i])``. One that ends after all of them goes on and counts all
    ``transactions``. Without an entering window, ``(new_start, new_count)`` leaves.
    """

    latest_end: int | None = None  # no entering window ends later; None if none can enter
    transactions: int = 0
    new_start: int | None = None
    new_count: int | None = None
    restarts: np.ndarray = NO_TIMES
    starts: np.ndarray = NO_TIMES
    counts: np.ndarray = NO_TIMES

    def leaving(self, start, count, interval_us: int):
        """The windows that leave for those that enter, given as arrays."""
        at = np.searchsorted(self.restarts, start + interval_us)
        goes_on = at == len(self.restarts)
        return (
            np.where(goes_on, start, np.append(self.starts, 0)[at]),
            np.where(goes_on, count + self.transactions, np.append(self.counts, 0)[at]),
        )

    def after(self, start: int | None, count: int | None, interval_us: int):
        """The window that leaves for one that enters, if any does."""
        if start is None:
            return self.new_start, self.new_count
        starts, counts = self.leaving(np.array([start]), np.array([count]), interval_us)
        return int(starts[0]), int(counts[0])

    def shortened(self) -> Summary:
        """Without entries that no window reaches; of neighbours with one outcome, the last stays."""
        if self.latest_end is None or not len(self.restarts):
            return self._replace(restarts=NO_TIMES, starts=NO_TIMES, counts=NO_TIMES)
        end = np.searchsorted(self.restarts, self.latest_end) + 1
        restarts, starts, counts = self.restarts[:end], self.starts[:end], self.counts[:end]
        keep = np.append((np.diff(starts) != 0) | (np.diff(counts) != 0), True)
        return self._replace(restarts=restarts[keep], starts=starts[keep], counts=counts[keep])


def summarize(times: np.ndarray, latest: int | None, latest_end: int | None, interval_us: int) -> Summary:
    """Summary of one chunk's transaction times, in arrival order.

    ``latest`` is the latest time known before the chunk.
    """
    if not len(times):
        return Summary(latest_end)
    highest = np.maximum.accumulate(times)
    place = np.flatnonzero(np.append(True, highest[1:] > highest[:-1]))
    tops = times[place]
    # from each new latest time, follow the restarts to the last one in the chunk
    last = np.searchsorted(tops, tops + interval_us)
    last = np.where(last < len(tops), last, np.arange(len(tops)))
    while (last[last] != last).any():
        last = last[last]
    starts, counts = tops[last], len(times) - place[last]
    first = len(tops) if latest is None else np.searchsorted(tops, latest, "right")
    return Summary(
        latest_end, len(times), int(starts[0]), int(counts[0]), tops[first:], starts[first:], counts[first:]
    ).shortened()


def combine(parts: list[Summary], interval_us: int) -> Summary:
    """Summary of neighbouring stretches, given in order."""
    whole = parts[0]
    for part in parts[1:]:
        starts, counts = part.leaving(whole.starts, whole.counts, interval_us)
        new_start, new_count = part.after(whole.new_start, whole.new_count, interval_us)
        whole = Summary(
            whole.latest_end,
            whole.transactions + part.transactions,
            new_start,
            new_count,
            np.append(whole.restarts, part.restarts),
            np.append(starts, part.starts),
            np.append(counts, part.counts),
        ).shortened()
    return whole


def changes(column: pa.Array) -> np.ndarray:
    """For each row but the first, whether its value differs from the row above."""
    codes = column.dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
    return codes[1:] != codes[:-1]


def numbers(column: pa.Array) -> np.ndarray:
    return column.cast(pa.int64()).fill_null(0).to_numpy(zero_copy_only=False)


def chunk_summaries(interval_us: int):
    """mapInArrow body: one summary per chunk of rows sorted by account, chunk and arrival."""

    def row(chunk, times):
        found = summarize(np.concatenate(times), chunk["latest"], chunk["latest_end"], interval_us)
        return {"account_id": chunk["account_id"], "node": chunk["node"], **found._asdict()}

    def run(batches):
        chunk, times = None, []
        for batch in batches:
            if not batch.num_rows:
                continue
            done = []
            has_txn = batch.column("has_txn").fill_null(False).to_numpy(zero_copy_only=False)
            t = numbers(batch.column("_t"))
            first = np.flatnonzero(np.append(True, changes(batch.column("account_id")) | changes(batch.column("node"))))
            for begin, end in pairwise([*first.tolist(), batch.num_rows]):
                here = {c: batch.column(c)[begin].as_py() for c in ("account_id", "node", "latest", "latest_end")}
                if here != chunk:
                    if chunk:
                        done.append(row(chunk, times))
                    chunk, times = here, []
                times.append(t[begin:end][has_txn[begin:end]])
            yield pa.RecordBatch.from_pylist(done, SUMMARY)
        if chunk:
            yield pa.RecordBatch.from_pylist([row(chunk, times)], SUMMARY)

    return run


#: What a chunk does to an entering window, as columns.
OUTCOME_FIELDS = [
    *[T.StructField(name, T.LongType()) for name in ("transactions", "new_start", "new_count")],
    *[T.StructField(name, T.ArrayType(T.LongType())) for name in ("restarts", "starts", "counts")],
]


def summaries_of_times(interval_us: int):
    """mapInArrow body: rows of whole chunks, their ``times`` replaced by the summary's columns.

    Nothing is known of the time before a chunk, so any window may enter.
    """
    ever = np.iinfo(np.int64)
    names = [field.name for field in OUTCOME_FIELDS]

    def run(batches):
        for batch in batches:
            times = batch.column("times")
            values, ends = times.values.to_numpy(), times.offsets.to_numpy()
            found = [summarize(values[a:b], ever.min, ever.max, interval_us)._asdict() for a, b in pairwise(ends)]
            out = batch.drop_columns("times")
            for name in names:
                kind = SUMMARY.field(name).type
                out = out.append_column(name, pa.array([summary[name] for summary in found], kind))
            yield out

    return run


def windows_in_turn(interval_us: int, kept: Sequence[str]):
    """mapInArrow body: the columns ``kept`` of chunks with the window that enters each.

    Rows come sorted by account and chunk. An account's first chunk is entered by its saved window.
    """

    def run(batches):
        account, summary, window = None, None, (None, None)
        for batch in batches:
            accounts = batch.column("account_id").to_pylist()
            saved = zip(batch.column("_s_ws").to_pylist(), batch.column("_s_wc").to_pylist(), strict=True)
            entering = []
            for i, (key, first) in enumerate(zip(accounts, saved, strict=True)):
                if summary is None or key != account:
                    window = (None, None) if None in first else first
                else:
                    window = read_summary(*summary).after(*window, interval_us)
                account, summary = key, (batch, i)
                entering.append(window)
            out = batch.select(kept)
            for name, values in zip(("_c_ws", "_c_wc"), zip(*entering, strict=True), strict=False):
                out = out.append_column(name, pa.array(values, pa.int64()))
            if entering:
                yield out

    return run


def read_summary(rows: pa.Table | pa.RecordBatch, i: int) -> Summary:
    def value(name):
        cell = rows[name][i]
        return cell.values.to_numpy() if pa.types.is_list(cell.type) else cell.as_py()

    return Summary(**{name: value(name) for name in Summary._fields if name in rows.schema.names})


def read_summaries(group: pa.Table) -> list[Summary]:
    return [read_summary(group, i) for i in range(group.num_rows)]


def merged(interval_us: int):
    """applyInArrow body: neighbouring summaries as the one of their parent."""

    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by("node")
        whole = combine(read_summaries(group), interval_us)
        ids = {"account_id": group["account_id"][0].as_py(), "node": group["parent"][0].as_py()}
        return pa.Table.from_pylist([{**ids, **whole._asdict()}], SUMMARY)

    return run


def handed_down(interval_us: int):
    """applyInArrow body: from the window that enters a parent, those that enter its children."""

    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by("node")
        window = group["start"][0].as_py(), group["count"][0].as_py()
        if None in window:
            window = None, None
        entering = []
        for summary in read_summaries(group):
            entering.append(window)
            window = summary.after(*window, interval_us)
        starts, counts = zip(*entering, strict=True)
        return pa.Table.from_arrays(
            [group["account_id"], group["node"], pa.array(starts, pa.int64()), pa.array(counts, pa.int64())],
            schema=ENTERING,
        )

    return run


def entering_windows(
    rows: DataFrame, saved: DataFrame, most_chunks: int, interval_us: int, fan_in: int = FAN_IN
) -> DataFrame:
    """(account_id, node, start, count): the window that enters each chunk.

    ``rows`` are sorted by account, chunk and arrival within partitions that hold whole
    chunks. They have the columns account_id, node (the chunk's number in its account, from 0),
    latest, latest_end, has_txn and _t. ``saved`` has each account's window before
    its first chunk (account_id, start, count). No account has more than ``most_chunks``.
    """
    levels = [rows.mapInArrow(chunk_summaries(interval_us), SUMMARY_DDL)]
    parent = F.floor(F.col("node") / fan_in).alias("parent")
    while most_chunks > fan_in:
        levels[-1] = levels[-1].checkpoint()  # it is read on the way up and on the way down
        groups = levels[-1].select("*", parent).groupBy("account_id", "parent")
        levels.append(groups.applyInArrow(merged(interval_us), SUMMARY_DDL))
        most_chunks = -(-most_chunks // fan_in)
    entering = saved.select("account_id", F.lit(0).cast("long").alias("node"), "start", "count")
    for level in reversed(levels):
        above = entering.withColumnRenamed("node", "parent")
        groups = level.select("*", parent).join(above, ["account_id", "parent"], "left").groupBy("account_id", "parent")
        entering = groups.applyInArrow(handed_down(interval_us), ENTERING_DDL)
    return entering
