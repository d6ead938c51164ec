"""Near-duplicate documents by 64-bit SimHash fingerprints.

To find fingerprints that differ in few bits, each one is mapped to the bit
counts of its 32 two-bit segments. The Manhattan distance of two such vectors is
never more than the number of differing bits, so it rules out pairs before their
bits are compared. Linked fingerprints differ in ``max_bits`` segments at most. The
segments are dealt into ``max_bits + 2`` blocks; two linked fingerprints then agree
in two whole blocks. Every pair of blocks is a grid over the fingerprints, and linked
ones share a cell of at least one grid. A cell holds equal segments, not just equal
counts, which far fewer unrelated fingerprints have in common.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardauth.llm.components import components
from cardauth.llm.tables import as_bytes, keep_rows, map_rows, saved, text_key

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: Fingerprints of one cell that are compared in one go; larger cells are tiled.
CELL_ROWS = 200_000
#: Cells up to this size are compared many at a time, larger ones row by row.
SMALL_CELL = 48
#: The lower bit of each segment.
_LOW_BITS = 0x5555555555555555


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Bits set in over half the shingle hashes; 0 if there is no word."""
    words = text.lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    size = min(shingle_words, len(words))
    starts = [0, *ends[: len(words) - size].tolist()]
    stops = (ends[size - 1 :] - 1).tolist()
    shingles = [joined[a:b] for a, b in zip(starts, stops, strict=True)]
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(shingles)
    )
    counts = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[k : k + 4096].view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Rows (doc_id, text_key, fingerprint) of whole texts; null counts as empty."""

    def make():
        def work(batch: pa.RecordBatch) -> dict:
            made = [fingerprint(text, shingle_words) for text in batch.column("text").to_pylist()]
            return {
                "doc_id": batch.column("doc_id"),
                "text_key": batch.column("text_key"),
                "fingerprint": np.array(made, np.uint64).view(np.int64),
            }

        return work

    rows = docs.select("doc_id", text_key().alias("text_key"), as_bytes().alias("text"))
    return map_rows(rows, "doc_id long, text_key long, fingerprint long", make)


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def segment_counts(prints: np.ndarray) -> np.ndarray:
    """The bit counts of the segments, each as so many ones in its two bits.

    Written like this, the Manhattan distance of two vectors of counts is the
    number of differing bits.
    """
    low, high = prints & np.uint64(_LOW_BITS), (prints >> np.uint64(1)) & np.uint64(_LOW_BITS)
    return (low | high) | ((low & high) << np.uint64(1))


def near(prints: np.ndarray, counts: np.ndarray, a, b, max_bits: int) -> np.ndarray:
    """Which pairs of positions (a, b) are linked: by Manhattan distance first, then exactly."""
    found = np.bitwise_count(counts[a] ^ counts[b]) <= max_bits
    maybe = np.flatnonzero(found)
    left, right = (np.broadcast_to(side, found.shape)[maybe] for side in (a, b))
    found[maybe] = np.bitwise_count(prints[left] ^ prints[right]) <= max_bits
    return found


def cells(prints: DataFrame, max_bits: int) -> DataFrame:
    """Each row once for each grid, with its cell there."""
    word = F.col("fingerprint")
    blocks = [0] * (max_bits + 2)
    for segment in range(32):
        blocks[segment % len(blocks)] |= 3 << 2 * segment
    grids = [
        F.struct(F.lit(k).alias("grid"), word.bitwiseAND(F.lit(signed(a | b))).alias("cell"))
        for k, (a, b) in enumerate(combinations(blocks, 2))
    ]
    return prints.select("*", F.inline(F.array(*grids)))


def linked(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between nodes whose fingerprints differ in ``max_bits`` bits or fewer.

    ``prints`` has one row (node, fingerprint) for each fingerprint; nodes may be
    of any type. The links
    join all that belongs together, but a crowd of similar fingerprints is
    joined by a tree, not by all its pairs.
    """
    rows = cells(prints, max_bits)
    # a cell with very many rows becomes tiles; any two of its rows meet in one tile
    large = saved(
        rows.groupBy("grid", "cell").count().where(F.col("count") > CELL_ROWS), "large-cells"
    )
    if not large.isEmpty():
        parts = F.coalesce(F.ceil(F.col("count") * 2 / CELL_ROWS).cast("int"), F.lit(1))
        own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
        pairs = F.transform(
            F.sequence(F.lit(0), F.col("parts") - 1),
            lambda other: F.least(other, own) * F.col("parts") + F.greatest(other, own),
        )
        rows = rows.join(large, ["grid", "cell"], "left").withColumn("parts", parts)
        rows = rows.withColumn("tile", F.explode(pairs))
    else:
        rows = rows.withColumn("tile", F.lit(0))
    rows = rows.withColumn("key", F.xxhash64("grid", "cell", "tile")).select(
        "key", "fingerprint", "node"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rest = batch if rest is None else pa.concat_batches([rest, batch])
            key = rest.column("key").to_numpy()
            done = int(np.searchsorted(key, key[-1])) if len(key) else 0
            yield joined(rest.slice(0, done))
            rest = rest.slice(done)
        if rest is not None:
            yield joined(rest)

    def joined(rows: pa.RecordBatch) -> pa.RecordBatch:
        key, prints = (rows.column(name).to_numpy() for name in ("key", "fingerprint"))
        a, b = links_in_cells(key, prints, np.arange(len(key)), max_bits)
        node = rows.column("node")
        return pa.RecordBatch.from_pydict({"a": node.take(pa.array(a)), "b": node.take(pa.array(b))})

    kind = prints.schema["node"].dataType
    schema = StructType().add("a", kind).add("b", kind)
    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(run, schema)


def links_in_cells(
    key: np.ndarray, prints: np.ndarray, node: np.ndarray, max_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Links among rows with equal keys; ``key`` is sorted."""
    prints = prints.view(np.uint64)
    counts = segment_counts(prints)
    begin = np.flatnonzero(np.diff(key, prepend=~key[:1]))
    sizes = np.diff(begin, append=len(key))
    ends = np.repeat(begin + sizes, sizes)
    small = np.repeat(sizes <= SMALL_CELL, sizes)
    found = []
    for step in range(1, SMALL_CELL):
        left = np.flatnonzero(small & (np.arange(len(key)) + step < ends))
        if not len(left):
            break
        left = left[near(prints, counts, left, left + step, max_bits)]
        found.append((left, left + step))
    for first, size in zip(begin.tolist(), sizes.tolist(), strict=True):
        if size <= SMALL_CELL:
            continue
        # search outwards from a row; a row once reached isn't compared with again
        open_rows = np.arange(first, first + size)
        reached: list[int] = []
        while len(open_rows):
            if not reached:
                reached.append(int(open_rows[0]))
                open_rows = open_rows[1:]
            row = reached.pop()
            reaches = near(prints, counts, open_rows, row, max_bits)
            if reaches.any():
                others = open_rows[reaches]
                found.append((np.full(len(others), row), others))
                reached += others.tolist()
                open_rows = open_rows[~reaches]
    a, b = (np.concatenate([pair[k] for pair in found] or [begin[:0]]) for k in (0, 1))
    return node[a], node[b]


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Rows (doc_id, text_key, fingerprint, component_id), one for each row of ``docs``.

    component_id is the smallest doc_id reachable over links, itself included.
    Documents without a word have fingerprint 0 and link like any other. So do
    rows with a null id; their component_id is null if no row with an id is in
    their group.
    """
    return grouped_rows(docs, shingle_words, max_bits).drop("stays")


def grouped_rows(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """The rows of ``near_duplicates``, and whether each one ``stays`` for its group."""
    rows = saved(fingerprints(docs, shingle_words), "fingerprints")
    nodes = rows.groupBy("fingerprint").agg(
        F.min("doc_id").alias("node"), F.min("text_key").alias("first_key")
    )
    nodes = saved(nodes, "distinct-fingerprints")
    component = F.coalesce("component", "node")
    component_id, first = component, F.lit(False)
    if not nodes.where("node is null").isEmpty():
        # fingerprints that only rows without an id have are nodes too, larger than all ids
        node = F.struct(F.isnull("node").alias("unnamed"), F.coalesce("node", "fingerprint").alias("number"))
        nodes = nodes.withColumn("node", node)
        component_id = F.when(~component["unnamed"], component["number"])
        first = component["unnamed"] & (component["number"] == F.col("fingerprint"))
    # one id may stand for several fingerprints where ids repeat; these are then one group
    grouped = components(linked(nodes.select("fingerprint", "node"), max_bits))
    of_print = nodes.join(grouped, "node", "left").select(
        "fingerprint", "first_key", component_id.alias("component_id"), first.alias("first")
    )
    named = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))
    stays = named | (F.col("first") & (F.col("text_key") == F.col("first_key")))
    columns = ["doc_id", "text_key", "fingerprint", "component_id", stays.alias("stays")]
    return rows.join(of_print, "fingerprint", "left").select(columns)


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each group, with all its columns: the one with the smallest id.

    A row without an id stays only if no row with an id is in its group, and
    then for all others like it.
    """
    return keep_rows(docs, grouped_rows(docs, SHINGLE_WORDS, MAX_BITS).where("stays"))
