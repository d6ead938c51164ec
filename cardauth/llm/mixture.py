"""Mixing of overlapping sources to token quotas.

Documents are counted by membership pattern, the set of sources they belong
to. A min-cost flow routes the words of each pattern to the quotas of its
sources; a second use of the same words costs more than the first, so
repetition is spread and used only where quotas need it. Documents are then
taken in the order of a seeded hash, up to the cut at which each flow is met.
"""

from __future__ import annotations

import heapq
import json
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from itertools import cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardauth.llm.tables import SPACES, as_bytes, map_rows, saved, text_key

MAX_REPEATS = 2
SEED = 17
#: Distinct membership patterns the flow is solved for; more is an error.
MAX_PATTERNS = 20_000
BUCKETS = 1024
_SPAN = 1 << 52


def word_count(docs: DataFrame, *keep: str) -> DataFrame:
    """Columns ``keep`` and ``size``, the words between white space (null text: 0)."""

    def make():
        def work(batch):
            sizes = [len(text.split()) for text in batch.column("_text").to_pylist()]
            columns = {name: batch.column(name) for name in keep}
            return columns | {"size": sizes}

        return work

    kinds = dict(docs.dtypes)
    schema = ", ".join([*(f"`{name}` {kinds[name]}" for name in keep), "size long"])
    return map_rows(docs.select(*keep, as_bytes().alias("_text")), schema, make)


def weighted_quotas(
    sizes: dict[str | None, int], weights: tuple[int, ...], share: float, most: float
) -> dict[str | None, float]:
    """Share ``share`` times all words among sources by repeating weights.

    Sources take their weight in code-point order, null last. No quota exceeds
    ``most`` times its source's size; the excess is shared again by weight.
    """
    order = sorted(sizes, key=lambda name: (name is None, (name or "").encode()))
    weight = dict(zip(order, cycle(weights)))
    quotas: dict[str | None, float] = {}
    rest, free = share * sum(sizes.values()), list(order)
    while free:
        total = sum(weight[name] for name in free)
        over = [name for name in free if rest * weight[name] / total > most * sizes[name]]
        if not over:
            return quotas | {name: rest * weight[name] / total for name in free}
        for name in over:
            quotas[name] = most * sizes[name]
            rest -= quotas[name]
        free = [name for name in free if name not in quotas]
    return quotas


def route(
    supply: dict[tuple, int], quotas: dict[str | None, int], repeats: int = MAX_REPEATS
) -> dict[tuple[tuple, str | None], int]:
    """Words that each pattern gives each of its sources, at the least repetition cost.

    ``supply`` maps a pattern (tuple of sources) to its words. The nth use of a
    pattern's words costs n per word. Successive cheapest paths, each found by
    Dijkstra's algorithm with potentials.
    """
    start, end = ("start",), ("end",)
    cost: dict[tuple, int] = {}
    room: dict[tuple, int] = defaultdict(int)
    next_to: dict[tuple, list] = defaultdict(list)

    def link(a: tuple, b: tuple, size: int, price: int) -> None:
        room[a, b] += size
        cost[a, b], cost[b, a] = price, -price
        next_to[a].append(b)
        next_to[b].append(a)

    for pattern, words in supply.items():
        for nth in range(1, repeats + 1):
            link(start, ("use", pattern, nth), words, nth)
            link(("use", pattern, nth), ("pattern", pattern), words, 0)
        for source in pattern:
            link(("pattern", pattern), ("source", source), repeats * words, 0)
    for source, quota in quotas.items():
        link(("source", source), end, quota, 0)

    height: dict[tuple, int] = defaultdict(int)
    while True:
        far, came, heap, tie = {start: 0}, {}, [(0, 0, start)], 0
        while heap:
            length, _, node = heapq.heappop(heap)
            if length > far[node]:
                continue
            for other in next_to[node]:
                if room[node, other] > 0:
                    to = length + cost[node, other] + height[node] - height[other]
                    if to < far.get(other, 1 << 60):
                        far[other], came[other], tie = to, node, tie + 1
                        heapq.heappush(heap, (to, tie, other))
        if end not in far:
            break
        for node in list(next_to):
            height[node] += min(far.get(node, far[end]), far[end])
        path, node = [], end
        while node != start:
            path.append((came[node], node))
            node = came[node]
        size = min(room[step] for step in path)
        for a, b in path:
            room[a, b] -= size
            room[b, a] += size
    return {
        (pattern, source): room[("source", source), ("pattern", pattern)]
        for pattern in supply
        for source in pattern
    }


def seeded_order(seed: int) -> Column:
    """The place of a document in a pattern's order, in [0, _SPAN)."""
    return F.pmod(F.xxhash64(F.lit(seed), "doc_id", text_key()), F.lit(_SPAN))


def pattern_of(members: Column) -> Column:
    return F.to_json(F.array_sort(F.array_distinct(members)), {"ignoreNullFields": "false"})


@dataclass
class Mix:
    """What to take: ``cuts`` by pattern, and the words of each source and its quota.

    ``written`` has each pattern as Spark writes it.
    """

    sized: DataFrame
    cuts: DataFrame
    sizes: dict[str | None, int]
    quotas: dict[str | None, float]
    repeats: int
    written: dict[tuple, str]


def plan_mix(
    docs: DataFrame,
    members: Column,
    quotas_for: Callable[[dict[str | None, int]], dict[str | None, float]],
    repeats: int = MAX_REPEATS,
    seed: int = SEED,
) -> Mix:
    """Choose documents so that each source's words come near its quota.

    ``members`` is the array of sources that a row belongs to (null is a source
    of its own), ``quotas_for`` turns words per source into quotas. Documents
    are taken whole, up to ``repeats`` times. Null texts have no words and are
    never taken; repeated rows are chosen together. The same rows and seed give
    the same choice, in any order of rows. Without rows nothing is taken.
    """
    spark = docs.sparkSession
    rows = docs.select(
        "doc_id", "text", pattern_of(members).alias("pattern"), seeded_order(seed).alias("order")
    )
    sized = saved(word_count(rows, "doc_id", "pattern", "order"), "document-sizes")
    found = sized.groupBy("pattern").agg(F.sum("size")).take(MAX_PATTERNS + 1)
    supply = {tuple(json.loads(pattern)): words for pattern, words in found}
    written = {tuple(json.loads(pattern)): pattern for pattern, _ in found}
    if len(supply) > MAX_PATTERNS:
        raise ValueError(f"more than {MAX_PATTERNS} combinations of sources")
    sizes: dict[str | None, int] = defaultdict(int)
    for pattern, words in supply.items():
        for source in pattern:
            sizes[source] += words
    quotas = quotas_for(dict(sizes))
    flow = route(supply, {source: round(quota) for source, quota in quotas.items()}, repeats)

    ends = []  # where, in words of repeated passes over the pattern, each source's share ends
    for pattern, words in supply.items():
        given = [source for source in pattern if flow[pattern, source]]
        end = 0
        for nth, source in enumerate(given):
            end += flow[pattern, source]
            last = nth == len(given) - 1
            ends.append((written[pattern], nth, source, end // words, end % words, last))
    schema = "pattern string, nth int, source string, pass long, words long, last boolean"
    cuts = saved(cut_orders(sized, spark.createDataFrame(ends, schema)), "mixture-cuts")
    return Mix(sized, cuts, dict(sizes), quotas, repeats, written)


def taken(mix: Mix, rows: DataFrame) -> DataFrame:
    """Add ``taken`` to rows with pattern and order: for each use, the source it counts for."""
    cut = F.struct("nth", "end", "filler", "source")
    cuts = mix.cuts.groupBy("pattern").agg(F.array_sort(F.collect_list(cut)).alias("cuts"))

    def source_of(nth: Column) -> Column:
        place = nth * F.lit(_SPAN) + F.col("order")
        return F.filter("cuts", lambda cut: (place < cut["end"]) | place.eqNullSafe(cut["filler"]))

    uses = F.transform(F.sequence(F.lit(0), F.lit(mix.repeats - 1)), source_of)
    sources = F.transform(F.filter(uses, lambda cuts: F.size(cuts) > 0), lambda cuts: cuts[0]["source"])
    rows = rows.join(F.broadcast(cuts), "pattern", "left")  # MAX_PATTERNS rows at most
    return rows.withColumn("taken", F.coalesce(sources, F.array().cast("array<string>"))).drop("cuts")


def mixed_sizes(mix: Mix) -> DataFrame:
    """Rows (doc_id, pattern, size, taken), one for each document."""
    return taken(mix, mix.sized).drop("order")


def mixed_documents(mix: Mix, docs: DataFrame, members: Column, seed: int = SEED) -> DataFrame:
    """The rows of ``docs`` that the mixture takes, each as often as it is used."""
    has_words = F.rlike(F.col("text"), F.lit(f"[^{SPACES}]"))
    rows = docs.where(has_words).select(
        F.struct("*").alias("row"), pattern_of(members).alias("pattern"), seeded_order(seed).alias("order")
    )
    return taken(mix, rows).select("row", F.explode("taken")).select("row.*")


def cut_orders(sized: DataFrame, ends: DataFrame) -> DataFrame:
    """Turn ends counted in words into places in the seeded order.

    Words are summed by ranges of the order first; only the range in which an
    end falls is then sorted. A pattern's last end may fall inside a document.
    The one behind it whose size fits the missing words best fills the gap.
    """
    width = _SPAN // BUCKETS
    sized = sized.withColumn("range", F.floor(F.col("order") / width))
    before = Window.partitionBy("pattern").orderBy("range")
    ranges = (
        sized.groupBy("pattern", "range")
        .agg(F.sum("size").alias("held"))
        .withColumn("first", F.sum("held").over(before) - F.col("held"))
    )
    ends = F.broadcast(ends)  # one row for each source of at most MAX_PATTERNS patterns
    inside = (F.col("words") >= F.col("first")) & (F.col("words") < F.col("first") + F.col("held"))
    found = ranges.join(ends, "pattern").where(inside)
    within = Window.partitionBy("pattern", "nth").orderBy("order", "size", "doc_id")
    until = F.col("first") + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0))
    over = F.when(F.col("until") > F.col("words"), F.struct("order", (F.col("until") - F.col("size")).alias("held")))
    cuts = (
        sized.join(found, ["pattern", "range"])
        .withColumn("until", until)
        .groupBy("pattern", "nth", "source", "pass", "words", "last")
        .agg(F.min(over).alias("over"))
        .select("*", F.col("over")["order"].alias("cut"), (F.col("words") - F.col("over")["held"]).alias("gap"))
        .drop("over")
    )
    cuts = saved(cuts, "mixture-cuts")
    fits = (F.col("order") >= F.col("cut")) & F.col("size").between(1, F.col("gap"))
    fillers = (
        sized.join(F.broadcast(cuts.where("last").select("pattern", "cut", "gap")), "pattern")
        .where(fits)
        .groupBy("pattern")
        .agg(F.max_by("order", F.struct("size", "order")).alias("filler"))
    )
    start = F.col("pass") * F.lit(_SPAN)
    filler = F.when(F.col("last"), start + F.col("filler"))
    return cuts.join(fillers, "pattern", "left").select(
        "pattern", "nth", "source", (start + F.col("cut")).alias("end"), filler.alias("filler")
    )
