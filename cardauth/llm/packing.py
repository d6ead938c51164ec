"""Packing of tokenized documents into training sequences of a fixed capacity.

The lengths are packed by patterns: every way to fill a sequence with two or
three documents is a pattern, and a non-negative least-squares fit says how
often to repeat each one so that together they use up the histogram of lengths.
Repeats are rounded and never exceed the documents there are; what is left is
packed by best fit, longest first. All of this works on the histogram, whose
size is the capacity, not the number of documents. Spark then numbers the
documents of each length and looks up their places.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardauth.llm.tables import as_bytes, map_rows, saved

CAPACITY = 4096
END_ID = 1
#: The shortest document of a three-document pattern has a length that is a multiple of this.
PATTERN_GRAIN = 8
FIT_STEPS = 150
#: Bytes of encoded words that a worker process remembers before it starts afresh.
CACHE_BYTES = 48 << 20
#: Marks after a word's last letter; the tokenizer encodes them apart from the letters.
END_MARKS = b".,;:!?#%*&$"
#: Letters whose normal form is their lower case. Words of these alone go straight to the
#: tokenizer's vocabulary, without its normalizing and splitting.
PLAIN_LETTERS = "a-zß-öø-ÿ"
#: Pieces that are numbered together in one group.
RANK_GROUP = 100_000


class WordIds(dict):
    """Token ids of words, as bytes; a word is encoded when it is first looked up."""

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        tokenizer = Tokenizer.from_str(definition)
        self.encode = tokenizer.encode_batch_fast
        self.split_plain = tokenizer.model.tokenize
        self.is_plain = re.compile(f"[{PLAIN_LETTERS}]+").fullmatch
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.byte_letters = {code: as_bytes(chr(code))[0][0] for code in range(ord("ß"), ord("ÿ") + 1)}
        self.held = 0

    def __missing__(self, word: bytes) -> bytes:
        letters = word.rstrip(END_MARKS)
        if letters != word and letters.decode()[-1:].lower().isalpha():
            ids = self[letters] + self[word[len(letters) :]]
        elif self.is_plain(text := word.decode().lower()):
            parts = self.split_plain(text.translate(self.byte_letters))
            ids = array("I", [part.id for part in parts]).tobytes()
        else:
            ids = array("I", self.encode([word.decode()], add_special_tokens=False)[0].ids).tobytes()
        self[word] = ids
        self.held += len(word) + len(ids) + 100
        return ids

    def stay_small(self) -> None:
        if self.held > CACHE_BYTES:
            self.clear()
            self.held = 0


@lru_cache(maxsize=1)
def word_ids(definition: str) -> WordIds:
    """The words encoded so far, shared by all tasks of one worker process."""
    return WordIds(definition)


def tokenize(
    docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False
) -> DataFrame:
    """Token pieces of at most ``capacity`` ids: doc_id, piece, start, length, ids_crc32.

    ``tokenizer`` is the path of a byte-level tokenizer file that lower-cases texts,
    drops white space and splits letters from marks, so a text's ids are those of its
    words in lower case. Each document ends with ``END_ID``; only longer ones are cut. Null and empty texts give one piece that holds just the
    end id. A row with a null id keeps it, and repeated rows are packed each on
    their own. ``with_ids`` adds the ids themselves.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    definition_of = docs.sparkSession.sparkContext.broadcast(definition)

    def make():
        known = word_ids(definition_of.value)
        end = np.array([END_ID], "<u4").tobytes()

        def work(batch: pa.RecordBatch) -> dict:
            known.stay_small()
            # fewer different words; only the names of special tokens must keep their case
            texts = [
                (text if b"<|" in text else text.lower()).split()
                for text in batch.column("text").to_pylist()
            ]
            out = defaultdict(list)
            for doc_id, words in zip(batch.column("doc_id").to_pylist(), texts, strict=True):
                ids = b"".join(map(known.__getitem__, words)) + end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start : start + 4 * capacity]
                    out["doc_id"].append(doc_id)
                    out["piece"].append(piece)
                    out["start"].append(start // 4)
                    out["length"].append(len(part) // 4)
                    out["ids_crc32"].append(zlib.crc32(part))
                    if with_ids:
                        out["ids"].append(np.frombuffer(part, "<i4"))
            return out

        return work

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    schema += ", ids array<int>" if with_ids else ""
    return map_rows(docs.select("doc_id", as_bytes().alias("text")), schema, make)


def patterns(lengths: np.ndarray, capacity: int, grain: int = PATTERN_GRAIN) -> np.ndarray:
    """Rows of three lengths (0: unused), ascending, that fill a sequence exactly."""
    there = np.zeros(capacity + 1, bool)
    there[lengths] = True
    shortest = np.flatnonzero(there[: capacity // 3 + 1])
    shortest = shortest[(shortest > 0) & (shortest % grain == 0)]
    found = []
    for a in [0, *shortest.tolist()]:
        b = np.arange(max(a, 1), (capacity - a) // 2 + 1)
        c = capacity - a - b
        b, c = b[there[b] & there[c]], c[there[b] & there[c]]
        found.append(np.stack([np.full(len(b), a), b, c], 1))
    return np.concatenate(found)


def fit_repeats(found: np.ndarray, histogram: np.ndarray, steps: int = FIT_STEPS) -> np.ndarray:
    """Repeats x >= 0 of each pattern that bring the lengths they use near the histogram.

    Accelerated projected gradient on the squared error, scaled per pattern by
    how often its lengths occur in the patterns.
    """
    x = np.zeros(len(found))
    if not len(found):
        return x
    size = len(histogram)
    used = np.bincount(found.ravel(), minlength=size).astype(float)
    used[0] = 0
    scale = 1 / (3 * used[found].max(1))
    want = histogram.astype(float)
    want[0] = 0
    ahead, momentum = x, 1.0
    for _ in range(steps):
        error = sum(np.bincount(found[:, k], ahead, size) for k in range(3)) - want
        error[0] = 0
        after = np.maximum(ahead - scale * error[found].sum(1), 0)
        grown = (1 + (1 + 4 * momentum**2) ** 0.5) / 2
        ahead = after + (momentum - 1) / grown * (after - x)
        x, momentum = after, grown
    return x


def plan_places(histogram: np.ndarray, capacity: int) -> np.ndarray:
    """Places for every document of every length.

    Returns rows (length, first rank, copies per sequence, first sequence,
    offset), sorted; they hold for the ranks up to the next row of that length.
    """
    left = histogram.astype(np.int64).copy()
    bins: list[tuple[int, tuple]] = []  # how many sequences hold ((length, copies), ...)
    found = patterns(np.flatnonzero(left), capacity)
    repeats = np.rint(fit_repeats(found, left)).astype(np.int64)
    for k in np.argsort(-repeats, kind="stable"):
        if not repeats[k]:
            break
        content: dict[int, int] = defaultdict(int)
        for length in found[k].tolist():
            content[length] += length > 0
        content.pop(0, None)
        times = min(int(repeats[k]), *(int(left[n]) // c for n, c in content.items()))
        if times:
            bins.append((times, tuple(content.items())))
            for length, copies in content.items():
                left[length] -= times * copies
    bins += best_fit(left, capacity)

    rows, rank, sequence = [], defaultdict(int), 0
    for times, content in bins:
        offset = 0
        for length, copies in content:
            rows.append((length, rank[length], copies, sequence, offset))
            rank[length] += times * copies
            offset += length * copies
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def best_fit(histogram: np.ndarray, capacity: int) -> list[tuple[int, tuple]]:
    """Best-fit decreasing, for all documents of one length and all equal sequences at once."""
    room: dict[int, list[tuple[int, tuple]]] = defaultdict(list)
    room_left = np.zeros(capacity + 1, bool)

    def put(free: int, times: int, content: tuple) -> None:
        if times:
            room[free].append((times, content))
            room_left[free] = True

    for length in np.flatnonzero(histogram)[::-1].tolist():
        count = int(histogram[length])
        while count:
            fits = int(np.argmax(room_left[length:])) + length
            if room_left[fits]:
                times, content = room[fits].pop()
                room_left[fits] = bool(room[fits])
            else:
                fits, content = capacity, ()
                times = -(-count // (capacity // length))
            copies = min(fits // length, count)
            full = min(times, count // copies)
            put(fits - copies * length, full, (*content, (length, copies)))
            count -= full * copies
            rest = times - full
            if rest and count:
                put(fits - count * length, 1, (*content, (length, count)))
                rest, count = rest - 1, 0
            if content:
                put(fits, rest, content)
    return [one for same in room.values() for one in same]


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to pieces with a ``length`` of 1 to ``capacity``.

    Offsets in a sequence are gapless from 0. Pieces of equal length are
    interchangeable; doc_id and piece decide among them. No pieces give no rows.
    """
    pieces = saved(pieces, "pieces")
    counts = pieces.groupBy("length").count().collect()  # at most ``capacity`` rows
    histogram = np.zeros(capacity + 1, np.int64)
    for row in counts:
        histogram[row["length"]] = row["count"]
    plan = pieces.sparkSession.sparkContext.broadcast(plan_places(histogram, capacity))

    # a frequent length is numbered in groups, each starting where the one before ends
    groups = int(histogram.max()) // RANK_GROUP + 1
    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups))
    rows = pieces.withColumn("_group", group)
    before = Window.partitionBy("length").orderBy("_group")
    starts = (
        rows.groupBy("length", "_group")
        .count()
        .withColumn("_first", F.sum("count").over(before) - F.col("count"))
        .drop("count")
    )
    within = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    ranked = (
        rows.withColumn("_nth", F.row_number().over(within) - 1)
        .join(starts, ["length", "_group"])
        .withColumn("_rank", F.col("_first") + F.col("_nth"))
        .select(*pieces.columns, "_rank")
    )

    def place(batches):
        table = plan.value
        key = table[:, 0] << 44 | table[:, 1]
        for batch in batches:
            length = batch.column("length").to_numpy(zero_copy_only=False)
            rank = batch.column("_rank").to_numpy(zero_copy_only=False)
            row = table[np.searchsorted(key, length << 44 | rank, "right") - 1]
            nth = rank - row[:, 1]
            columns = [batch.column(k) for k in range(batch.num_columns - 1)]
            columns += [
                pa.array(row[:, 3] + nth // row[:, 2]),
                pa.array(row[:, 4] + nth % row[:, 2] * length),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)

    names = [*pieces.columns, "sequence_id", "offset"]
    schema = ranked.drop("_rank").schema.add("sequence_id", "long").add("offset", "long")
    return ranked.mapInArrow(place, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """Whole training sequences (sequence_id, ids) of packed pieces that carry their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(parts["ids"]).alias("ids"))
