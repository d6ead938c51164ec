"""Per-account history in arrival order: the state every event is judged on.

For each event the engine attaches the key's state *before* the event:

* the stored account: the first account record of the key, never replaced;
* the previous transaction: the latest earlier transaction, flagged or not;
* the anchored window: ``(start, count)``. A transaction with
  ``time < start + interval`` adds one; any other transaction restarts the
  window at its own time with count 1. Account records change nothing.

Plan shape (one shuffle of the events)::

    Exchange hash(account_id, chunk) -> Window lag (drop redelivered copies)
    -> Filter -> Window first/last (stored account, previous transaction)
    -> mapInArrow (anchored window scan) -> Project

The first two kinds of state are associative, so Spark's window functions
compute them on the JVM. The anchored window is not: each start depends on
the previous start, so it is a sequential scan over the sorted partition in
Arrow batches, holding O(1) state.

Hot keys. One key may hold a large share of all events. Keys with more than
``hot_rows`` events are cut into chunks along their arrival order (``chunk``
must be a non-decreasing integral function of the order, e.g. an offset
range), so that each chunk is its own task. Each chunk then needs the state
left by all earlier chunks of its key:

* stored account and previous transaction come from a per-chunk aggregate
  (``min_by`` / ``max_by``) and a window over the small chunk summary table;
* the anchored window comes from per-chunk summaries of what a chunk does to
  any window that enters it, merged in a tree (``operators/window_tree.py``).

The first kind is one narrow row per chunk, and only these meet in one task.

Results are identical to scanning each key in one piece.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import WindowSpec

from cardauth.operators.window_tree import (
    OUTCOME_FIELDS,
    changes,
    entering_windows,
    numbers,
    summaries_of_times,
    windows_in_turn,
)
from cardauth.schema import DEFAULT_ACCOUNT_ID, DEFAULT_TRANSACTION_ID
from cardauth.session import checkpoint_root

KEY = "account_id"
_CHUNK = "_chunk"
_T = "_t"

#: So many events a task sorts, on average, however long the log is.
TASK_EVENTS = 250_000


def _acct() -> Column:
    return F.struct(
        F.col("active_card").alias("active_card"),
        F.col("available_limit").alias("available_limit"),
    )


def _txn() -> Column:
    return F.struct(
        F.col("transaction_id").alias("transaction_id"),
        F.col("txn_account_id").alias("txn_account_id"),
        F.col("merchant").alias("merchant"),
        F.col("amount").alias("amount"),
        F.col("time").alias("time"),
    )


_ACCT_TYPE = T.StructType(
    [
        T.StructField("active_card", T.BooleanType()),
        T.StructField("available_limit", T.IntegerType()),
    ]
)
_TXN_TYPE = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("txn_account_id", T.StringType()),
        T.StructField("merchant", T.StringType()),
        T.StructField("amount", T.IntegerType()),
        T.StructField("time", T.TimestampType()),
    ]
)

# Carry columns: the state a (key, chunk) starts from.
_C_ACCT, _C_TXN, _C_WS, _C_WC = "_c_acct", "_c_txn", "_c_ws", "_c_wc"


def _micros(c: Column) -> Column:
    return F.unix_micros(c)


def normalize_saved_state(state: DataFrame) -> DataFrame:
    """Shape a saved-state table (layout of ``auth_state``) as engine carries.

    Null ids inside the saved last transaction, and a null flag or limit
    inside a saved account, read as the defaults.
    """
    txn = F.col("last_transaction")
    return state.select(
        F.col("account_id").alias(KEY),
        F.when(
            F.col("account").isNotNull(),
            F.struct(
                F.coalesce(F.col("account.active_card"), F.lit(False)).alias("active_card"),
                F.coalesce(F.col("account.available_limit"), F.lit(0)).alias("available_limit"),
            ),
        ).alias(_C_ACCT),
        F.when(
            txn.isNotNull(),
            F.struct(
                F.coalesce(txn["transaction_id"], F.lit(DEFAULT_TRANSACTION_ID)).alias(
                    "transaction_id"
                ),
                F.coalesce(txn["account_id"], F.lit(DEFAULT_ACCOUNT_ID)).alias("txn_account_id"),
                txn["merchant"].alias("merchant"),
                txn["amount"].alias("amount"),
                txn["time"].alias("time"),
            ),
        ).alias(_C_TXN),
        _micros(F.col("window_start")).alias(_C_WS),
        F.col("window_count").cast("long").alias(_C_WC),
    )


# ---------------------------------------------------------------------------
# Python side: the window scan over Arrow batches, with O(1) state.
# ---------------------------------------------------------------------------


def _valid(column: pa.Array) -> np.ndarray:
    return column.is_valid().to_numpy(zero_copy_only=False)


def _restarts(t: np.ndarray, first: np.ndarray, ws: np.ndarray, has_ws: np.ndarray, interval_us: int):
    """Positions where the window restarts, for the transaction times of several groups.

    Group g holds ``t[first[g]:first[g + 1]]`` and enters with the window start
    ``ws[g]``, if any. A restart is always a new maximum of its group's times, so
    the next one is the first place where the running maximum reaches the end of
    the window. That place is searched for all positions at once; only the
    restarts themselves are then followed one by one.
    """
    values, rank = np.unique(t, return_inverse=True)
    width = len(values) + 1
    group = np.repeat(np.arange(len(first) - 1), np.diff(first))
    highest = np.maximum.accumulate(group * width + rank)

    def reaches(groups: np.ndarray, times: np.ndarray) -> np.ndarray:
        return np.searchsorted(highest, groups * width + np.searchsorted(values, times))

    following = reaches(group, t + interval_us).tolist()
    entry = np.where(has_ws, reaches(np.arange(len(ws)), ws + interval_us), first[:-1])
    found = []
    for at, end in zip(entry.tolist(), first[1:].tolist(), strict=True):
        while at < end:
            found.append(at)
            at = following[at]
    return np.array(found, np.int64)


def _window_scan(interval_us: int, kept: Sequence[str] | None = None, more: Mapping[str, int] | None = None):
    """mapInArrow body: the columns ``kept`` (default: all) with the anchored window before each row.

    Rows arrive sorted by (key, chunk, order); a new (key, chunk) starts from
    its carry columns, one that goes on from the batch before from its last window.
    ``more`` holds further intervals by the ending of their columns' names.
    """
    intervals = {"": interval_us, **(more or {})}

    def run(batches):
        last = None
        left = dict.fromkeys(intervals, (None, None))
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            keys, chunks = batch.column(KEY), batch.column(_CHUNK)
            head = np.flatnonzero(np.concatenate(([True], changes(keys) | changes(chunks))))
            goes_on = (keys[0].as_py(), chunks[0].as_py()) == last
            last = (keys[n - 1].as_py(), chunks[n - 1].as_py())

            has_txn = batch.column("has_txn").fill_null(False).to_numpy(zero_copy_only=False)
            t = numbers(batch.column(_T))[has_txn]
            times = np.append(t, 0)
            seen = np.concatenate(([0], np.cumsum(has_txn)))  # transactions before each row
            first = seen[np.append(head, n)]
            # the window before a row is the one after the transaction above it, if its group has one;
            # the last entry is the window after the whole batch
            group = np.repeat(np.arange(len(head)), np.diff(np.append(head, n)))
            group = np.append(group, group[-1])

            out = batch.select(kept or batch.schema.names)
            for name, width in intervals.items():
                carried = batch.column(_C_WS + name), batch.column(_C_WC + name)
                ws, wc = (numbers(column)[head] for column in carried)
                has_ws = (_valid(carried[0]) & _valid(carried[1]))[head]
                if goes_on:
                    ws_last, wc_last = left[name]
                    has_ws[0] = ws_last is not None
                    ws[0], wc[0] = ws_last or 0, wc_last or 0

                start = np.full(len(t) + 1, -1)
                restarts = _restarts(t, first, ws, has_ws, width)
                start[restarts] = restarts
                start = np.maximum.accumulate(start)
                begin = np.where(seen > first[group], start[seen - 1], -1)
                restarted = begin >= first[group]
                known = restarted | has_ws[group]
                out_s = np.where(restarted, times[begin], ws[group])
                out_c = np.where(restarted, seen - begin, wc[group] + seen - first[group])
                left[name] = (int(out_s[n]), int(out_c[n])) if known[n] else (None, None)
                unknown = ~known[:n]
                out = out.append_column("_ws" + name, pa.array(out_s[:n], mask=unknown))
                out = out.append_column("_wc" + name, pa.array(out_c[:n], mask=unknown))
            yield out

    return run


# ---------------------------------------------------------------------------
# Spark side
# ---------------------------------------------------------------------------


def _order_struct(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def hot_keys(ev: DataFrame, hot_rows: int) -> tuple[DataFrame | None, int]:
    """Keys with more than ``hot_rows`` events, as a small frame, or None; and the number of all events.

    One aggregation over the key column alone (map-side partial counts, so a
    hot key costs no more than any other). The result holds at most
    ``rows / hot_rows`` keys, and one row for all others. It is
    checkpointed to the shared checkpoint folder, so the keys stay on the
    cluster and the aggregation runs once; only two numbers are
    read here, which keeps the common case, no hot key, to a single
    shuffle of the events.
    """
    checkpoint_root(ev.sparkSession)
    hot = F.col("count") > hot_rows
    counted = (
        ev.groupBy(KEY)
        .count()
        .groupBy(hot.alias("hot"), F.when(hot, F.col(KEY)).alias(KEY))
        .agg(F.sum("count").alias("events"))
        .checkpoint(eager=True)
    )
    found, events = counted.agg(F.count_if("hot"), F.coalesce(F.sum("events"), F.lit(0))).first()
    return (counted.where("hot").select(KEY) if found else None), events


def _dealt(df: DataFrame, events: int, by: Sequence[str]) -> DataFrame:
    """Partition by columns. A large log gets more partitions than is usual, so that its tasks don't grow with it."""
    tasks = -(-events // TASK_EVENTS)
    if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(tasks, *by)
    return df.repartition(*by)


def _first_and_last(order: Sequence[str]) -> tuple[Column, Column]:
    """Aggregates of a chunk: its first account record and its last transaction."""
    seq, acct, txn = _order_struct(order), F.col("has_account"), F.col("has_txn")
    return (
        F.min_by(F.when(acct, _acct()), F.when(acct, seq)).alias("_first_acct"),
        F.max_by(F.when(txn, _txn()), F.when(txn, seq)).alias("_last_txn"),
    )


def _stored_before(before: WindowSpec) -> tuple[Column, Column]:
    """Stored account and previous transaction that a chunk starts from; ``before`` spans its key's earlier chunks."""
    return (
        F.coalesce(F.col("_s_acct"), F.first("_first_acct", ignorenulls=True).over(before)).alias(_C_ACCT),
        F.coalesce(F.last("_last_txn", ignorenulls=True).over(before), F.col("_s_txn")).alias(_C_TXN),
    )


def _with_saved(chunks: DataFrame, saved: DataFrame | None) -> DataFrame:
    """Chunks with the saved state of their key, null where there is none."""
    if saved is None:
        return chunks.select(
            "*",
            F.lit(None).cast(_ACCT_TYPE).alias("_s_acct"),
            F.lit(None).cast(_TXN_TYPE).alias("_s_txn"),
            F.lit(None).cast("long").alias("_s_ws"),
            F.lit(None).cast("long").alias("_s_wc"),
        )
    saved = saved.select(
        KEY,
        F.col(_C_ACCT).alias("_s_acct"),
        F.col(_C_TXN).alias("_s_txn"),
        F.col(_C_WS).alias("_s_ws"),
        F.col(_C_WC).alias("_s_wc"),
    )
    return chunks.join(saved, KEY, "left")


def _short_carries(ev: DataFrame, order: Sequence[str], interval_us: int, saved: DataFrame | None) -> DataFrame:
    """The entry state of every chunk of every key, for events of a short time.

    Nothing is written or counted on the way, so a micro-batch takes no job of its own for this.
    An account's chunk summaries are gone through in order in one task, a row each.
    """
    times = F.collect_set(F.when(F.col("has_txn"), F.struct(*order, _T)))  # a set, so copies count once
    chunks = ev.groupBy(KEY, _CHUNK).agg(*_first_and_last(order), F.sort_array(times)[_T].alias("times"))
    kept = chunks.drop("times").schema
    chunks = chunks.mapInArrow(summaries_of_times(interval_us), T.StructType([*kept, *OUTCOME_FIELDS]))
    before = Window.partitionBy(KEY).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    chunks = _with_saved(chunks, saved).select(
        KEY, _CHUNK, *_stored_before(before), "_s_ws", "_s_wc", *[field.name for field in OUTCOME_FIELDS]
    )
    carries = chunks.select(KEY, _CHUNK, _C_ACCT, _C_TXN).schema
    carries = T.StructType([*carries, T.StructField(_C_WS, T.LongType()), T.StructField(_C_WC, T.LongType())])
    return chunks.mapInArrow(windows_in_turn(interval_us, carries.names[:4]), carries)


def _hot_carries(
    ev: DataFrame,
    hot_set: DataFrame,
    events: int,
    order: Sequence[str],
    chunk: Column,
    interval_us: int,
    saved: DataFrame | None,
    window: bool = True,
    more: Mapping[str, int] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split hot keys into chunks and compute each chunk's entry state.

    Returns ``(ev_with_chunk, carries)`` where carries has one row per
    (key, chunk) of every hot key.
    """
    # Few rows, though Spark estimates them by the log's size. A shuffle by key would put a hot key in one task.
    hot = F.broadcast(hot_set.select(KEY, F.lit(True).alias("_hot")))
    ev = ev.join(hot, KEY, "left").withColumn(
        _CHUNK, F.when(F.col("_hot"), chunk.cast("long")).otherwise(F.lit(0).cast("long"))
    )
    hot_ev = ev.where(F.col("_hot"))

    # Associative part: first account record, last transaction, max time.
    summary = hot_ev.groupBy(KEY, _CHUNK).agg(
        *_first_and_last(order), F.max(F.when(F.col("has_txn"), F.col(_T))).alias("_max_t")
    )
    hot_saved = saved.join(hot.select(KEY), KEY, "left_semi") if saved is not None else None
    summary = _with_saved(summary, hot_saved)
    in_order = Window.partitionBy(KEY).orderBy(_CHUNK)
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    run_max = F.max("_max_t").over(before)
    s_ws = F.when(F.col("_s_wc").isNotNull(), F.col("_s_ws"))
    summary = summary.select(
        KEY,
        _CHUNK,
        *_stored_before(before),
        (F.row_number().over(in_order) - 1).cast("long").alias("node"),
        # The latest time before the chunk that is known, and where the last window may end.
        F.greatest(run_max, s_ws).alias("latest"),
        (F.greatest(run_max, s_ws + F.lit(interval_us - 1)) + F.lit(interval_us)).alias("latest_end"),
        "_s_ws",
        "_s_wc",
    )

    if not window:
        nothing = F.lit(None).cast("long")
        carries = summary.select(
            KEY, _CHUNK, _C_ACCT, _C_TXN, nothing.alias(_C_WS), nothing.alias(_C_WC)
        )
        return ev.drop("_hot"), carries

    summary = summary.checkpoint()
    most_chunks = summary.agg(F.max("node")).first()[0] + 1
    rows = _dealt(hot_ev.select(KEY, _CHUNK, *order, "has_txn", _T), events, [KEY, _CHUNK]).join(
        F.broadcast(summary.select(KEY, _CHUNK, "node", "latest", "latest_end")), [KEY, _CHUNK], "left"
    )
    rows = _drop_copies(rows, order).sortWithinPartitions(KEY, _CHUNK, *order)
    start = summary.where("node = 0").select(KEY, F.col("_s_ws").alias("start"), F.col("_s_wc").alias("count"))
    carries = summary.select(KEY, _CHUNK, "node", _C_ACCT, _C_TXN)
    for name, width in {"": interval_us, **(more or {})}.items():
        timed = rows.withColumn("latest_end", F.col("latest_end") + F.lit(width - interval_us))
        windows = entering_windows(timed, start, most_chunks, width).select(
            KEY, "node", F.col("start").alias(_C_WS + name), F.col("count").alias(_C_WC + name)
        )
        carries = carries.join(windows, [KEY, "node"], "left")
    carries = carries.drop("node")
    return ev.drop("_hot"), carries


def _drop_copies(df: DataFrame, order: Sequence[str], parts: Sequence[str] = (KEY, _CHUNK)) -> DataFrame:
    """Drop redelivered copies: rows of one partition group with the same order values.

    Needs rows partitioned by ``parts``; adds no shuffle.
    """
    w = Window.partitionBy(*parts).orderBy(*order)
    same = None
    for c in order:
        eq = F.lag(F.col(c)).over(w) == F.col(c)
        same = eq if same is None else (same & eq)
    return (
        df.withColumn("_copy", F.coalesce(same, F.lit(False)))
        .where(~F.col("_copy"))
        .drop("_copy")
    )


def attach_history(
    events: DataFrame,
    order: Sequence[str],
    *,
    interval_s: int = 120,
    initial_state: DataFrame | None = None,
    chunk: Column | None = None,
    hot_rows: int = 1_000_000,
    drop_copies: bool = True,
    window: bool = True,
    more_intervals_s: Sequence[int] = (),
) -> DataFrame:
    """Attach each key's state before every event.

    ``events`` holds the flat event columns (``account_id`` is the routing key;
    transactions must have a time). ``order`` names columns whose values give
    the arrival order within a key and are unique per message; rows of one key
    with equal ``order`` are redelivered copies and are kept once when
    ``drop_copies`` is set. ``initial_state`` is a saved-state table in the
    layout of ``auth_state`` (keys without a row start empty). ``chunk`` turns
    on hot-key splitting; see the module documentation. With ``hot_rows`` 0, every key is
    divided, and no job looks for hot ones first: for micro-batches. Without ``window`` the
    scan of anchored windows, the only part outside the JVM, is left out.
    ``more_intervals_s`` names further intervals whose windows are found in the same
    pass; they come as window_start_N and window_count_N. A saved state holds the window
    of one interval only, so the two don't go together.

    Adds: prior_exists, prior_active_card, prior_available_limit,
    prev_exists, prev_transaction_id, prev_txn_account_id, prev_merchant,
    prev_amount, prev_time and, with ``window``, window_start and window_count.
    """
    interval_us = int(interval_s) * 1_000_000
    ev = events.withColumn(_T, _micros(F.col("time")))
    saved = normalize_saved_state(initial_state) if initial_state is not None else None
    more = {f"_{s}": int(s) * 1_000_000 for s in more_intervals_s}
    if more and (saved is not None or not window):
        raise ValueError("Further intervals need windows that start empty")

    carries = None
    all_divided = chunk is not None and hot_rows == 0 and window and not more
    hot, count = hot_keys(ev, hot_rows) if chunk is not None and not all_divided else (None, 0)
    if all_divided:
        # With a number given, Spark keeps the partitions apart, however small they are.
        ev = ev.withColumn(_CHUNK, chunk.cast("long"))
        ev = ev.repartition(ev.sparkSession.sparkContext.defaultParallelism, KEY, _CHUNK)
        carries = _short_carries(ev, order, interval_us, saved)
    elif hot is not None:
        ev, carries = _hot_carries(ev, hot, count, order, chunk, interval_us, saved, window, more)
        carries = carries if saved is not None else F.broadcast(carries)
    else:
        ev = ev.withColumn(_CHUNK, F.lit(0).cast("long"))

    # Without hot keys every key is one group: partition by the key alone
    # (a constant chunk column would be folded away and force a second shuffle).
    parts = [KEY, _CHUNK] if hot is not None or all_divided else [KEY]
    if saved is not None and not all_divided:
        cold = saved
        if hot is not None:
            # Hot keys take their saved state through their chunk carries;
            # every other key is the single chunk 0.
            cold = cold.join(hot, KEY, "left_anti").withColumn(
                _CHUNK, F.lit(0).cast("long")
            )
        cold = cold.select(*parts, _C_ACCT, _C_TXN, _C_WS, _C_WC)
        carries = cold if carries is None else carries.unionByName(cold)

    if not all_divided:
        ev = _dealt(ev, count, parts)
    if carries is not None:
        ev = ev.join(carries, parts, "left")
    else:
        ev = (
            ev.withColumn(_C_ACCT, F.lit(None).cast(_ACCT_TYPE))
            .withColumn(_C_TXN, F.lit(None).cast(_TXN_TYPE))
            .withColumn(_C_WS, F.lit(None).cast("long"))
            .withColumn(_C_WC, F.lit(None).cast("long"))
            .withColumns({c + name: F.lit(None).cast("long") for name in more for c in (_C_WS, _C_WC)})
        )
    if drop_copies:
        ev = _drop_copies(ev, order, parts)

    before = (
        Window.partitionBy(*parts)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    acct = F.coalesce(
        F.col(_C_ACCT),
        F.first(F.when(F.col("has_account"), _acct()), ignorenulls=True).over(before),
    )
    txn = F.coalesce(
        F.last(F.when(F.col("has_txn"), _txn()), ignorenulls=True).over(before),
        F.col(_C_TXN),
    )
    ev = ev.withColumn("_prior", acct).withColumn("_prev", txn)

    windows = []
    if window:
        ev = ev.drop(_C_ACCT, _C_TXN)
        kept = [*events.columns, "_prior", "_prev"]
        found = [T.StructField(c + name, T.LongType()) for name in ("", *more) for c in ("_ws", "_wc")]
        schema = T.StructType([*ev.select(*kept).schema.fields, *found])
        ev = ev.mapInArrow(_window_scan(interval_us, kept, more), schema)
        for name in ("", *more):
            windows.append(F.timestamp_micros(F.col("_ws" + name)).alias("window_start" + name))
            windows.append(F.col("_wc" + name).alias("window_count" + name))

    prior = F.col("_prior")
    prev = F.col("_prev")
    return ev.select(
        *[c for c in events.columns],
        prior.isNotNull().alias("prior_exists"),
        prior["active_card"].alias("prior_active_card"),
        prior["available_limit"].alias("prior_available_limit"),
        prev.isNotNull().alias("prev_exists"),
        prev["transaction_id"].alias("prev_transaction_id"),
        prev["txn_account_id"].alias("prev_txn_account_id"),
        prev["merchant"].alias("prev_merchant"),
        prev["amount"].alias("prev_amount"),
        prev["time"].alias("prev_time"),
        *windows,
    )
