"""Merchants with the most transactions, estimated in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardauth.plans.messages import valid_defaulted
from cardauth.sources.inputs import read_auth_inputs, table

#: Merchants that a summary tracks. An estimate is off by at most 3.5 / 50,000 of all transactions.
TRACKED = 50_000


def heavy_merchants(txns: DataFrame, top: int = 20, min_share: float = 0.01) -> DataFrame:
    """Up to ``top`` merchants with the largest estimated counts, each at least ``min_share`` of all.

    Tasks send summaries of bounded size, however many merchants there are.
    """
    summary = txns.agg(F.expr(f"approx_top_k(merchant, {top}, {TRACKED})").alias("found"), F.count("merchant").alias("n"))
    rows = summary.select("n", F.inline("found").alias("merchant", "transactions"))
    return rows.where(F.col("transactions") >= F.col("n") * min_share).drop("n")


def approx_top_merchants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The merchants with most transactions, from mergeable per-task summaries."""
    raw = read_auth_inputs(spark, table(sf_dir, "auth_inputs"))
    txns = valid_defaulted(raw).where(F.col("has_txn") & F.col("merchant").isNotNull())
    return heavy_merchants(txns)
