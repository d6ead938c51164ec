"""Views of the per-event history and verdicts: state columns, single rules,
result records, the text log and a date-partitioned verdict table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardauth.functions import rules as R
from cardauth.functions.render import render_line
from cardauth.functions.timefmt import utc_date
from cardauth.plans.authorize import input_context, judge
from cardauth.plans.messages import keyed_messages, rank_in_key
from cardauth.session import run_folder
from cardauth.sources.inputs import read_auth_inputs, table

_ID = ("log_partition", "log_offset", "account_id")


def _raw(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_auth_inputs(spark, table(sf_dir, "auth_inputs"))


def account_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The account record each event's key had stored before it arrived."""
    ctx = input_context(_raw(spark, sf_dir), window=False)
    return ctx.select(*_ID, "prior_exists", "prior_active_card", "prior_available_limit")


def previous_transaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The transaction each event's key saw last before it, accepted or not."""
    ctx = input_context(_raw(spark, sf_dir), window=False)
    return ctx.select(
        *_ID,
        "prev_transaction_id",
        "prev_txn_account_id",
        "prev_merchant",
        "prev_amount",
        "prev_time",
    )


def anchored_window(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The anchored 120-second window (start, count) before each event."""
    ctx = input_context(_raw(spark, sf_dir))
    return ctx.select(*_ID, "window_start", "window_count")


def _single_rule(
    spark: SparkSession, sf_dir: str, rule: R.Rule, window: bool = False
) -> DataFrame:
    ctx = input_context(_raw(spark, sf_dir), window=window)
    return ctx.where(rule.condition).select(*_ID, F.lit(rule.code).alias("code"))


def rule_account_already_initialized(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Account records arriving for an account that is already initialized."""
    return _single_rule(spark, sf_dir, R.account_already_initialized())


def rule_account_not_initialized(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Transactions arriving before their account has any account record."""
    return _single_rule(spark, sf_dir, R.account_not_initialized())


def rule_card_not_active(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Transactions against a stored account with an inactive card."""
    return _single_rule(spark, sf_dir, R.card_not_active())


def rule_insufficient_limit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Transactions above the stored (never debited) limit."""
    return _single_rule(spark, sf_dir, R.insufficient_limit())


def rule_high_frequency_small_interval(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fourth or later transactions of one anchored 120-second window."""
    return _single_rule(spark, sf_dir, R.high_frequency_small_interval(), window=True)


def rule_doubled_transaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Transactions repeating the key's previous transaction within 120 seconds."""
    return _single_rule(spark, sf_dir, R.doubled_transaction())


def result_account() -> Column:
    """The account shown with a verdict: incoming member, else stored, else null."""
    return F.when(
        F.col("has_account") | F.col("prior_exists"),
        F.struct(
            F.col("account_id").alias("account_id"),
            F.col("shown_active_card").alias("active_card"),
            F.col("shown_available_limit").alias("available_limit"),
        ),
    )


def project_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each verdict as a result record: shown account and violated rules."""
    judged = judge(_raw(spark, sf_dir))
    return judged.select(
        "log_partition", "log_offset", result_account().alias("account"), "violations"
    )


def render_verdict_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The human-readable verdict log, written to a text folder and returned with ids."""
    judged = judge(_raw(spark, sf_dir))
    lines = judged.select(
        "log_partition",
        "log_offset",
        render_line(result_account(), F.col("violations")).alias("line"),
    )
    path = f"{run_folder(spark, 'render_verdict_log')}/lines"
    lines.write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    written.select("line").write.mode("overwrite").text(f"{path}_text")
    return written


def write_by_day(verdicts: DataFrame, path: str) -> None:
    """Write verdicts partitioned by UTC ingestion date, replacing only the dates written.

    Rows are rebalanced by date rather than hash-partitioned by it: a day
    holds a seventh of a week's log, and adaptive execution splits each
    date's rows over as many evenly sized tasks as its volume needs.
    """
    (
        verdicts.withColumn("ingest_date", utc_date("ingested_at"))
        .hint("rebalance", "ingest_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ingest_date")
        .parquet(path)
    )


def write_verdicts_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all verdicts by ingestion day and report what each date partition holds."""
    judged = judge(_raw(spark, sf_dir))
    rows = judged.select(
        "log_partition",
        "log_offset",
        "account_id",
        F.col("shown_active_card").alias("active_card"),
        F.col("shown_available_limit").alias("available_limit"),
        "violations",
        "ingested_at",
    )
    path = f"{run_folder(spark, 'write_verdicts_by_day')}/verdicts"
    write_by_day(rows, path)
    return spark.read.parquet(path).groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("verdicts"),
        F.count(F.when(F.size("violations") > 0, 1)).alias("rejected"),
    )


def audit_account_history(
    spark: SparkSession, sf_dir: str, account_id: str | None = None
) -> DataFrame:
    """One account's whole history for case review: state met and verdict per event.

    Without ``account_id`` the key with most distinct messages is reviewed
    (ties: lowest id).
    """
    raw = _raw(spark, sf_dir)
    keyed = keyed_messages(raw).select("log_partition", "log_offset", "key")
    if account_id is None:
        # The busiest key, picked once: a single row comes back.
        top = (
            keyed.groupBy("key")
            .count()
            .orderBy(F.col("count").desc(), F.col("key").asc())
            .limit(1)
            .collect()
        )
        account_id = top[0]["key"] if top else None
    chosen = spark.createDataFrame([(account_id,)], "account_id string")
    ranks = rank_in_key(
        keyed.join(F.broadcast(chosen.withColumnRenamed("account_id", "key")), "key", "left_semi")
    ).select("log_partition", "log_offset", "seq_in_key")
    judged = judge(raw, only_keys=chosen)
    return judged.join(ranks, ["log_partition", "log_offset"], "left").select(
        "log_partition",
        "log_offset",
        F.col("seq_in_key").cast("long"),
        "prior_exists",
        "prior_available_limit",
        "window_start",
        "window_count",
        "prev_time",
        "violations",
    )
