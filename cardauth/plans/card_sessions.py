"""Sessions of card use: an account's transactions with less than a given gap between them.

Transactions are first summed up per account and stretch of time as long as the gap. Those
of one stretch always belong together, so this is a plain aggregation, and what is left
of an account has one row per stretch, however busy it is. Neighbours are then joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardauth.plans.authorize import written_judgement
from cardauth.sources.inputs import read_auth_inputs, table

GAP_S = 1800


def session_parts(judged: DataFrame, gap_s: int = GAP_S) -> DataFrame:
    """Transactions summed up by stretches of ``gap_s`` seconds."""
    micros = F.unix_micros("time")
    stretch = micros - F.pmod(micros, F.lit(gap_s * 1_000_000))
    approved = F.size("violations") == 0
    return judged.where("has_txn").groupBy("account_id", stretch.alias("stretch")).agg(
        F.min("time").alias("session_start"),
        F.max("time").alias("session_end"),
        F.count("*").alias("transactions"),
        F.count_if(~approved).alias("rejected"),
        F.coalesce(F.sum(F.when(approved, F.col("amount").cast("long"))), F.lit(0)).alias("spent"),
    ).drop("stretch")


def joined_sessions(parts: DataFrame, gap_s: int = GAP_S) -> DataFrame:
    """Join parts of sessions that begin less than ``gap_s`` seconds after an earlier one's end."""
    order = Window.partitionBy("account_id").orderBy("session_start", "session_end")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pause = F.unix_micros("session_start") - F.unix_micros(F.max("session_end").over(before))
    new = F.coalesce(pause >= gap_s * 1_000_000, F.lit(True))
    numbered = parts.withColumn("new", new.cast("long")).withColumn("session", F.sum("new").over(upto))
    return numbered.groupBy("account_id", "session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *[F.sum(c).alias(c) for c in ("transactions", "rejected", "spent")],
    ).drop("session")


def card_use_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each account's sessions of card use with their rejections and approved spending."""
    raw = read_auth_inputs(spark, table(sf_dir, "auth_inputs"))
    return joined_sessions(session_parts(written_judgement(spark, raw, "card_use_sessions")))
