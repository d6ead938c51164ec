"""Removal of passages that an earlier document already has.

A window is ``WINDOW`` consecutive words. Documents travel in slices of a few
megabytes. In each slice, consecutive windows that share their minimiser (the
lowest hash of two consecutive words inside the window) form a run, and each
different run goes once, as a packed string, to the minimiser's bucket: equal
windows have equal minimisers, so they meet there. The bucket sorts its windows
and answers, per slice, which ones a smaller document has. A passage that very
many documents share is one entry for each slice, not one for each document.

A frequent pair of words can be the minimiser of very many windows. Buckets with
more than ``MOST_WINDOWS`` are divided by the hash of the whole window: equal
windows still meet, and no bucket outgrows the memory of a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardauth.llm.tables import as_bytes, saved

WINDOW = 13
ANCHOR = 2
SLICE_TEXT = 4 << 20
BUCKET_TEXT = 8 << 20
#: Windows in one bucket, at most; they take some 250 bytes each while they are compared.
MOST_WINDOWS = 1 << 20
WORDS_AT_ONCE = 1 << 16
#: Effort of compression; what travels is several times the text.
LEVEL = 6
#: Sorts documents without an id last; nothing is removed in favour of one.
NO_ID = np.iinfo(np.int64).max
_MIX = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word; ``starts`` has where words start, each ends with a space."""
    sizes = np.diff(starts, append=len(text))
    powers = np.cumprod(np.full(int(sizes.max()), _MIX))
    hashes = np.empty(len(starts), np.uint64)
    for k in range(0, len(starts), WORDS_AT_ONCE):
        begin, size = starts[k : k + WORDS_AT_ONCE], sizes[k : k + WORDS_AT_ONCE]
        own = text[begin[0] : begin[-1] + size[-1]]
        place = np.arange(len(own)) - np.repeat(begin - begin[0], size)
        hashes[k : k + len(begin)] = np.add.reduceat(
            (own + np.uint64(1)) * powers[place], begin - begin[0]
        )
    hashes ^= hashes >> np.uint64(29)
    hashes *= _MIX
    return hashes ^ hashes >> np.uint64(32)


def rolled(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of ``size`` consecutive words, by first word; shorter at the end."""
    total = hashes.copy()
    for k in range(1, size):
        total *= _MIX
        total[: len(total) - k] += hashes[k:]
    return total ^ total >> np.uint64(31)


class Runs:
    """The words of some documents and their runs of windows with one minimiser."""

    def __init__(self, texts: list[bytes], ids: np.ndarray) -> None:
        words = [text.split() for text in texts]
        self.words = words
        self.text = b"".join(b" ".join(own) + b" " for own in words if own)
        counts = np.array([len(own) for own in words], np.int64)
        self.first_word = np.cumsum(counts) - counts
        self.ids = np.repeat(ids, counts)
        coded = np.frombuffer(self.text, np.uint8)
        self.ends = np.flatnonzero(coded == 32)
        self.starts = np.concatenate([[0], self.ends[:-1] + 1]) if len(self.ends) else self.ends
        self.valid = np.arange(len(self.ids)) + WINDOW <= np.repeat(self.first_word + counts, counts)
        if not self.valid.any():
            self.begin = self.end = np.zeros(0, np.int64)
            self.lowest = self.hashes = np.zeros(0, np.uint64)
            return
        self.hashes = word_hashes(coded, self.starts)
        anchors = rolled(self.hashes, ANCHOR)
        lowest = anchors.copy()
        for k in range(1, WINDOW - ANCHOR + 1):
            np.minimum(lowest[:-k], anchors[k:], out=lowest[:-k])
        new = self.valid.copy()
        new[1:] &= ~self.valid[:-1] | (lowest[1:] != lowest[:-1])
        self.begin = np.flatnonzero(new)
        last = self.valid.copy()
        last[:-1] &= ~self.valid[1:] | new[1:]
        self.end = np.flatnonzero(last) + 1
        self.lowest = lowest[self.begin]

    def deal(self, buckets: int, parts: dict[int, int]) -> np.ndarray:
        """The bucket of each run.

        ``parts`` says into how many new buckets a large one is divided. Its
        windows become runs of their own, dealt out by the hash of all their words.
        """
        bucket = (self.lowest % np.uint64(buckets)).astype(np.int64)
        if not parts or not len(bucket):
            return bucket
        large, shares = np.array(sorted(parts.items()), np.int64).T
        nth = np.minimum(np.searchsorted(large, bucket), len(large) - 1)
        divided = large[nth] == bucket
        sizes = np.where(divided, self.end - self.begin, 1)
        bucket, nth, divided, begin, end, self.lowest = (
            np.repeat(x, sizes) for x in (bucket, nth, divided, self.begin, self.end, self.lowest)
        )
        self.begin = begin + np.arange(len(begin)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.end = np.where(divided, self.begin + 1, end)
        part = rolled(self.hashes, WINDOW)[self.begin] % shares[nth].astype(np.uint64)
        first = buckets + np.cumsum(shares) - shares
        return np.where(divided, first[nth] + part.astype(np.int64), bucket)

    def strings(self) -> list[bytes]:
        a, b = self.starts[self.begin].tolist(), self.ends[self.end + WINDOW - 2].tolist()
        return [self.text[x:y] for x, y in zip(a, b, strict=True)]


def in_slices(docs: DataFrame) -> DataFrame:
    """Rows (slice, data): documents of about ``SLICE_TEXT`` bytes, compressed together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        held = 0
        for batch in batches:
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                rows.append((doc_id, text))
                held += len(text) + 100
                if held >= SLICE_TEXT:
                    yield packed(rows)
                    rows, held = [], 0
        if rows:
            yield packed(rows)

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        rows.sort(key=lambda row: NO_ID if row[0] is None else row[0])
        table = pa.table({"doc_id": pa.array([r[0] for r in rows], pa.int64()), "text": [r[1] for r in rows]})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as writer:
            writer.write_table(table)
        data = zstandard.compress(sink.getvalue(), LEVEL)
        return pa.RecordBatch.from_pydict({"data": [data]})

    rows = docs.select("doc_id", as_bytes().alias("text")).mapInArrow(run, "data binary")
    return rows.select(F.monotonically_increasing_id().alias("slice"), "data")


def opened(data: bytes) -> tuple[pa.Array, Runs]:
    table = pa.ipc.open_stream(zstandard.decompress(data)).read_all()
    ids = table.column("doc_id").combine_chunks()
    return ids, Runs(table.column("text").to_pylist(), ids.fill_null(NO_ID).to_numpy())


def large_buckets(slices: DataFrame, buckets: int) -> dict[int, int]:
    """Buckets with more than ``MOST_WINDOWS`` windows, and into how many parts each is divided."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for data in batch.column("data").to_pylist():
                _, runs = opened(data)
                np.add.at(counts, runs.deal(buckets, {}), runs.end - runs.begin)
        there = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"bucket": there, "windows": counts[there]})

    counts = slices.select("data").mapInArrow(run, "bucket long, windows long")
    large = counts.groupBy("bucket").agg(F.sum("windows").alias("windows")).where(F.col("windows") > MOST_WINDOWS)
    # twice as many parts as needed, since they are not quite equal
    return {row["bucket"]: 1 + 2 * row["windows"] // MOST_WINDOWS for row in large.collect()}


def send_runs(slices: DataFrame, buckets: int, parts: dict[int, int]) -> DataFrame:
    """Rows (bucket, slice, data) with the different runs of each slice.

    Documents are in the order of their ids, so a run's first document is its smallest.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, data in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                _, runs = opened(data)
                dealt = runs.deal(buckets, parts)
                first: dict[bytes, int] = {}
                for k, text in enumerate(runs.strings()):
                    first.setdefault(text, k)
                if not first:
                    continue
                texts, entry = list(first), np.fromiter(first.values(), np.int32, len(first))
                bucket = dealt[entry]
                order = np.argsort(bucket, kind="stable")
                edges = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1))
                out = []
                for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                    own = entry[order[a:b]]
                    owners = runs.ids[runs.begin[own]]
                    body = b"\n".join([texts[k] for k in order[a:b].tolist()])
                    # both rise, and small differences take less space
                    steps = np.concatenate([np.diff(own, prepend=0), np.diff(owners, prepend=0)])
                    head = np.int64(len(own)).tobytes() + steps.astype(np.int64).tobytes()
                    out.append(zstandard.compress(head + body, LEVEL))
                yield pa.RecordBatch.from_pydict(
                    {
                        "bucket": pa.array(bucket[order[edges[:-1]]]),
                        "slice": pa.array([number] * len(out), pa.int64()),
                        "data": pa.array(out, pa.binary()),
                    }
                )

    return slices.mapInArrow(run, "bucket long, slice long, data binary")


def answer(table: pa.Table) -> pa.Table:
    """For one bucket: per slice, the windows that a smaller document has, and its id."""
    texts, hashes, owners, places = [], [], [], []
    for part, data in enumerate(table.column("data").to_pylist()):
        data = zstandard.decompress(data)
        count = int(np.frombuffer(data, np.int64, 1)[0])
        entry, owner = np.frombuffer(data, np.int64, 2 * count, 8).reshape(2, -1).cumsum(1)
        text = data[8 + 16 * count :] + b"\n"
        coded = np.frombuffer(text, np.uint8)
        stops = np.flatnonzero((coded == 32) | (coded == 10))
        starts = np.concatenate([[0], stops[:-1] + 1])
        last = np.flatnonzero(coded[stops] == 10)  # the last word of each run
        sizes = np.diff(last, prepend=-1)
        run = np.repeat(np.arange(count), sizes)
        nth = np.arange(len(run)) - np.repeat(last + 1 - sizes, sizes)
        windows = np.flatnonzero(nth + WINDOW <= sizes[run])
        plain = np.where(coded == 10, np.uint8(32), coded)
        hashes.append(rolled(word_hashes(plain, starts), WINDOW)[windows])
        owners.append(owner[run[windows]])
        span = np.stack([starts[windows], stops[windows + WINDOW - 1]], 1)
        places.append(np.column_stack([np.full(len(windows), part), entry[run[windows]], nth[windows], span]))
        texts.append(text)
    hashed, owned, place = map(np.concatenate, (hashes, owners, places))
    order = np.lexsort((owned, hashed))
    hashed, owned, place = hashed[order], owned[order], place[order]
    opens = np.flatnonzero(np.diff(hashed, prepend=~hashed[:1]))
    sizes = np.diff(opens, append=len(hashed))
    smallest = np.repeat(owned[opens], sizes)
    shared = np.flatnonzero(np.repeat(sizes, sizes) > 1)
    group = np.repeat(opens, sizes)[shared]
    # equal hashes are only a hint: the words decide
    at = place[:, [0, 3, 4]]
    seen: dict[tuple[int, bytes], int] = {}
    for k, g, (part, a, b) in zip(shared.tolist(), group.tolist(), at[shared].tolist(), strict=True):
        smallest[k] = seen.setdefault((g, texts[part][a:b]), int(owned[k]))
    found = np.flatnonzero(smallest < owned)
    found = found[np.argsort(place[found, 0], kind="stable")]
    parts, begin = np.unique(place[found, 0], return_index=True)
    slices = table.column("slice").to_numpy()
    blobs = []
    for a, b in zip(begin.tolist(), [*begin.tolist(), len(found)][1:], strict=True):
        own = found[a:b]
        rows = np.column_stack([place[own, 1], place[own, 2], smallest[own]]) if len(own) else own
        blobs.append(zstandard.compress(rows.astype(np.int64).tobytes(), 1))
    return pa.table({"slice": pa.array(slices[parts], pa.int64()), "data": pa.array(blobs, pa.binary())})


def removed_words(runs: Runs, answers: list[bytes]) -> np.ndarray:
    """Marks the words to remove, given what the buckets said about the slice's runs."""
    smallest = runs.ids.copy()
    found = [np.frombuffer(zstandard.decompress(data), np.int64).reshape(-1, 3) for data in answers]
    for rows in found:
        smallest[runs.begin[rows[:, 0]] + rows[:, 1]] = rows[:, 2]
    first: dict[bytes, int] = {}
    for k, text in enumerate(runs.strings()):
        entry = first.setdefault(text, k)
        if entry != k:
            smallest[runs.begin[k] : runs.end[k]] = smallest[runs.begin[entry] : runs.end[entry]]
    starts = np.flatnonzero(runs.valid & (smallest < runs.ids))
    change = np.zeros(len(runs.ids) + WINDOW, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + WINDOW, -1)
    return np.cumsum(change)[: len(runs.ids)] > 0


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, n_words, n_removed, kept): kept is what is left, joined by single spaces.

    A word goes if a window over it also starts in a document with a smaller id.
    Windows are judged on the input, not on what is left. There is one row for
    each input row. Null and empty texts have no words. Rows with equal ids don't
    affect one another; those without an id count as larger than all others.
    """
    slices = saved(in_slices(docs), "document-slices")
    total = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + 3 * total // BUCKET_TEXT
    parts = large_buckets(slices, buckets)
    sent = send_runs(slices, buckets, parts)
    answers = sent.groupBy("bucket").applyInArrow(answer, "slice long, data binary")
    answers = answers.groupBy("slice").agg(F.collect_list("data").alias("answers"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, said in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                ids, runs = opened(data)
                runs.deal(buckets, parts)
                gone = removed_words(runs, said or [])
                out: dict[str, list] = {"n_words": [], "n_removed": [], "kept": []}
                for begin, words in zip(runs.first_word.tolist(), runs.words, strict=True):
                    own = gone[begin : begin + len(words)]
                    count = int(own.sum())
                    if count:
                        words = [word for word, bad in zip(words, own.tolist(), strict=True) if not bad]
                    out["n_words"].append(len(own))
                    out["n_removed"].append(count)
                    out["kept"].append(b" ".join(words).decode())
                yield pa.RecordBatch.from_pydict({"doc_id": ids} | out)

    rows = slices.join(answers, "slice", "left").select("data", "answers")
    return rows.mapInArrow(run, "doc_id long, n_words long, n_removed long, kept string")
