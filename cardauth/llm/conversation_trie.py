"""The prefix trie of conversations: which beginnings they share, and what sharing saves.

A conversation is a path of turn ids. Paths are held in containers, each under a
trie head (the turns that all its paths start with). An oversized container bursts:
its paths move on to new heads, one turn longer than what they all share. What is
left fits a task, which sorts the paths and sweeps them into nodes. Nodes above the
heads have members in many containers; Spark adds those up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardauth.llm.tables import as_bytes, map_rows, saved

#: Bytes of a turn's id, a digest of its role and text.
ID_BYTES = 16
#: A container with several paths bursts if they have more turns than this together.
MOST_TURNS = 200_000
NO_ENDS = hashlib.sha256().hexdigest()

NODE_SCHEMA = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, ends_sha256 string"
)
#: ``head`` is null for finished nodes, else the ids from the root to the node.
SWEPT_SCHEMA = f"{NODE_SCHEMA}, head binary, whole boolean, words long"


def turn_ids(turns: DataFrame) -> DataFrame:
    """Rows (conv_id, turn, id, words): what a trie needs to know of each turn."""

    def make():
        def work(batch: pa.RecordBatch) -> dict:
            ids, words = [], []
            for role, text in zip(*(batch.column(c).to_pylist() for c in ("role", "text")), strict=True):
                start = len(role).to_bytes(8, "little") + role
                ids.append(hashlib.blake2b(start + text, digest_size=ID_BYTES).digest())
                words.append(len(text.split()))
            return {"conv_id": batch.column("conv_id"), "turn": batch.column("turn"), "id": ids, "words": words}

        return work

    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), as_bytes("role").alias("role"), as_bytes().alias("text")
    )
    return map_rows(rows, "conv_id long, turn long, id binary, words long", make)


def paths(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Rows (conv_id, path, words): the joined turn ids of each conversation, and the words of each turn."""
    rows = turn_ids(turns).select("conv_id", F.struct("turn", "id", "words").alias("step"))
    if conv_ids is not None:
        there = conv_ids.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.lit(None).alias("step"))
        rows = rows.unionByName(there)
    rows = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps"))

    def make():
        def work(batch: pa.RecordBatch) -> dict:
            steps = batch.column("steps")
            ids, words = (steps.flatten().field(name).to_pylist() for name in ("id", "words"))
            edges = np.cumsum([0, *steps.value_lengths().to_pylist()]).tolist()
            spans = list(zip(edges[:-1], edges[1:], strict=True))
            return {
                "conv_id": batch.column("conv_id"),
                "path": [b"".join(ids[a:b]) for a, b in spans],
                "words": [words[a:b] for a, b in spans],
            }

        return work

    return map_rows(rows, "conv_id long, path binary, words array<long>", make)


def different_paths(rows: DataFrame) -> DataFrame:
    """One row (path, words, low, n, ends) for all conversations with the same turns.

    ``low`` is their smallest id, ``ends`` a digest of all ids in ascending order.
    They pass one after the other, so any number of copies takes little memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, found = None, []
        for batch in batches:
            for conv_id, path, words in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if now and path == now["path"]:
                    now["n"] += 1
                    now["ends"].update(b",%d" % conv_id)
                else:
                    now = {"path": path, "words": words, "low": conv_id, "n": 1}
                    now["ends"] = hashlib.sha256(b"%d" % conv_id)
                    found.append(now)
            yield table(found[:-1])
            found = found[-1:]
        yield table(found)

    def table(found: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([one | {"ends": one["ends"].hexdigest()} for one in found], schema=schema)

    fields = {"path": pa.binary(), "words": pa.list_(pa.int64()), "low": pa.int64(), "n": pa.int64(), "ends": pa.string()}
    schema = pa.schema(fields)
    # a digest decides the task, so that long paths are hashed once
    sorted_rows = rows.repartition("path").sortWithinPartitions("path", "conv_id")
    return sorted_rows.select("conv_id", "path", "words").mapInArrow(
        run, "path binary, words array<long>, low long, n long, ends string"
    )


def head(path: str | Column, depth: str | Column) -> Column:
    """The first ``depth`` turn ids of a path."""
    path, depth = (F.col(x) if isinstance(x, str) else x for x in (path, depth))
    return F.substring(path, F.lit(1), (depth * ID_BYTES).cast("int"))


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common from the start."""
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size // ID_BYTES
    differ = np.frombuffer(a, np.uint8, size) != np.frombuffer(b, np.uint8, size)
    return int(np.argmax(differ)) // ID_BYTES


def burst(found: DataFrame, most_turns: int) -> DataFrame:
    """Add ``depth``, the number of turns in the head of each path's container.

    Starts with one container under the root. Oversized containers burst until
    none is left that holds more than one path.
    """
    shared = F.udf(shared_turns, "long")  # called once for each oversized container
    found = saved(found.withColumn("depth", F.lit(0).cast("long")), "trie-containers")
    while True:
        sizes = found.groupBy(head("path", "depth").alias("head")).agg(
            F.sum(F.octet_length("path") / ID_BYTES).alias("turns"), F.min("path").alias("low"), F.max("path").alias("high")
        )
        large = sizes.where((F.col("turns") > most_turns) & (F.col("low") != F.col("high")))
        large = saved(large.select("head", (shared("low", "high") + 1).alias("next")), "trie-bursts")
        if large.isEmpty():
            return found
        moved = found.join(large, head("path", "depth") == large["head"], "left")
        found = saved(
            moved.select(*found.drop("depth").columns, F.coalesce("next", "depth").alias("depth")), "trie-containers"
        )


def sweep(rows: list[tuple]) -> Iterator[tuple]:
    """The nodes of one container, from its sorted rows (depth, path, words, low, n, ends)."""
    top, path, words, low, n, ends = rows[0]
    turns = len(path) // ID_BYTES
    if turns < top:  # a conversation that ends above the heads its container burst into
        yield from above(path, words, turns + 1, low, n, 0, 0, ends)
        return
    depths, parents, sizes, lows, counts, digests = [], [], [], [], [], []
    before, open_nodes = b"", []
    for _, path, words, low, n, ends in rows:
        if open_nodes:
            del open_nodes[shared_turns(before, path) - top + 1 :]
        for depth in range(top + len(open_nodes), len(path) // ID_BYTES + 1):
            parents.append(open_nodes[-1] if open_nodes else -1)
            open_nodes.append(len(depths))
            depths.append(depth)
            sizes.append(words[depth - 1] if depth else 0)
            lows.append(low)
            counts.append(0)
            digests.append(NO_ENDS)
        node = open_nodes[-1]  # sorted paths: nothing below it has been seen yet
        lows[node], counts[node], digests[node] = min(low, lows[node]), n, ends
        before = path
    children, leaves, spared = ([0] * len(depths) for _ in range(3))
    for k in range(len(depths) - 1, -1, -1):  # a node comes before those below it
        leaves[k] = leaves[k] or 1
        spared[k] += (counts[k] - 1) * sizes[k]
        if k:
            up = parents[k]
            lows[up] = min(lows[up], lows[k])
            counts[up] += counts[k]
            children[up] += 1
            leaves[up] += leaves[k]
            spared[up] += spared[k]
    path, words = rows[0][1], rows[0][2]
    yield (lows[0], top, None, counts[0], children[0], leaves[0], spared[0], digests[0], path[: top * ID_BYTES], True, sizes[0])
    for k in range(1, len(depths)):
        yield (lows[k], depths[k], lows[parents[k]], counts[k], children[k], leaves[k], spared[k], digests[k], None, True, sizes[k])
    yield from above(path, words, top, lows[0], counts[0], leaves[0], spared[0], NO_ENDS)


def above(path: bytes, words: list[int], top: int, low: int, n: int, leaves: int, spared: int, ends: str) -> Iterator[tuple]:
    """What a container adds to each node above depth ``top``; ``ends`` belongs to the lowest of them."""
    for depth in range(top):
        own = ends if depth == top - 1 else NO_ENDS
        yield (low, depth, None, n, None, leaves, spared, own, path[: depth * ID_BYTES], False, words[depth - 1] if depth else 0)


def swept(containers: DataFrame) -> DataFrame:
    """Sort the paths of each container and sweep them into nodes (see SWEPT_SCHEMA)."""
    names = [part.split()[0] for part in SWEPT_SCHEMA.split(", ")]
    kinds = {"string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_(), "long": pa.int64()}
    schema = pa.schema([(name, kinds[part.split()[1]]) for name, part in zip(names, SWEPT_SCHEMA.split(", "), strict=True)])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for _, container in groupby(rows(batches), itemgetter(0)):
            for node in sweep([row[1:] for row in container]):
                out.append(node)
                if len(out) >= 10_000:
                    yield table(out)
                    out = []
        if out:
            yield table(out)

    def table(out: list[tuple]) -> pa.RecordBatch:
        columns = zip(*out, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    dealt = containers.select(head("path", "depth").alias("head"), "depth", "path", "words", "low", "n", "ends")
    return dealt.repartition("head").sortWithinPartitions("head", "path").mapInArrow(run, SWEPT_SCHEMA)


def prefix_trie(turns: DataFrame, conv_ids: DataFrame | None = None, most_turns: int = MOST_TURNS) -> DataFrame:
    """One row for each different beginning of the conversations, the empty one (the root) included.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns are
    taken in ascending order, null first; ties are broken by content, and a repeated
    row is a turn of its own. Null roles and texts count as empty. Rows without a
    conv_id belong to no conversation. ``conv_ids`` names conversations that may have
    no turns; they end at the root. No conversations give no rows.

    Columns, all but the last long: conv_id (the smallest of the node's members),
    depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens (words that
    members share and a cache would read once, in the whole subtree), ends_sha256 (digest
    of the ids of those that end here, ascending, joined by commas). A conversation's
    turn ids, some 30 bytes a turn, have to fit into the memory of a task.
    """
    found = different_paths(paths(turns, conv_ids))
    nodes = saved(swept(burst(found, most_turns)), "trie-nodes")
    names = [part.split()[0] for part in NODE_SCHEMA.split(", ")]

    upper = nodes.where("not whole").groupBy("head").agg(
        F.min("conv_id").alias("conv_id"),
        F.first("depth").alias("depth"),
        F.sum("n_convs").alias("n_convs"),
        F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved_tokens").alias("below"),
        F.max(F.when(F.col("ends_sha256") != NO_ENDS, F.col("ends_sha256"))).alias("ends"),
        F.first("words").alias("words"),
    )
    upper = saved(upper, "trie-upper-nodes")
    # what each upper node saves counts for all nodes above it, too
    own = upper.select(
        (F.col("words") * (F.col("n_convs") - 1)).alias("own"), "head", F.explode(F.sequence(F.lit(0), "depth")).alias("up")
    )
    own = own.groupBy(head("head", "up").alias("head")).agg(F.sum("own").alias("own"))
    tops = nodes.where("whole and head is not null").select("head", *names)
    parent = F.when(F.col("depth") > 0, head("head", F.col("depth") - 1)).alias("parent")
    children = tops.select("head", "depth").union(upper.select("head", "depth")).select(parent)
    children = children.where("parent is not null").groupBy("parent").agg(F.count("*").alias("n_children"))
    upper_rows = (
        upper.join(own, "head")
        .join(children, F.col("head") == F.col("parent"))
        .withColumn("saved_tokens", F.col("below") + F.col("own"))
        .withColumn("ends_sha256", F.coalesce("ends", F.lit(NO_ENDS)))
        .withColumn("parent_conv_id", F.lit(None).cast("long"))
        .select("head", *names)
    )
    over = upper.select(F.col("head").alias("parent"), F.col("conv_id").alias("over"))
    linked = tops.union(upper_rows).withColumn("parent", parent).join(over, "parent", "left")
    linked = linked.withColumn("parent_conv_id", F.col("over")).select(*names)
    return nodes.where("head is null").select(*names).union(linked)
