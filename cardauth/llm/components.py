"""Connected components of a graph, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardauth.llm.tables import saved


def components(links: DataFrame) -> DataFrame:
    """Rows (node, component): the smallest node reachable, for every node with a link.

    ``links`` has the columns a and b, in either order. Each round is written to
    the shared folder, so that a lost executor costs one round at most.
    """
    ordered = links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    now = saved(ordered.distinct(), "links")
    before = None
    while True:
        now = saved(small_star(large_star(now)), "links")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    both = links.union(links.select("b", "a"))
    lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    far = both.where("b > a").join(lowest, "a")
    return far.select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    near = links.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), "low")
    return lowest.union(near).distinct().select("a", F.col("low").alias("b"))
