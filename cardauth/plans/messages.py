"""Jobs over the typed message log that need no per-account history.

Cleaning (redelivered copies, defaults, routing) and operational reports on
producers, log partitions and ingestion lag. All are scans plus aggregations
with map-side partial aggregation; the only ordered computations (rank within
a key, running maximum within a log partition) go through
:func:`cardauth.operators.running.running_aggregates`, which splits large keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardauth.functions.timefmt import seconds_between, utc_hour
from cardauth.operators.keying import (
    envelope_problem,
    fill_defaults,
    flatten_envelopes,
    routing_key,
)
from cardauth.operators.running import Running, running_aggregates
from cardauth.plans.authorize import CHUNK_SPAN, HOT_ROWS, INPUT_ORDER, PARTITION_ORDER, _chunk_for
from cardauth.sources.inputs import (
    MESSAGE_ID,
    dedupe_messages,
    read_auth_inputs,
    read_auth_state,
    table,
)

LATE_AFTER_S = 300


def _raw(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_auth_inputs(spark, table(sf_dir, "auth_inputs"))


def defaulted_messages(raw: DataFrame) -> DataFrame:
    """Distinct messages, flattened, with defaults inside present members."""
    flat = flatten_envelopes(dedupe_messages(raw), *MESSAGE_ID, "ingested_at", "producer")
    return fill_defaults(flat)


def keyed_messages(raw: DataFrame) -> DataFrame:
    """Distinct messages with at least one member and their routing key."""
    return (
        defaulted_messages(raw)
        .where(F.col("has_account") | F.col("has_txn"))
        .withColumn("key", routing_key())
    )


def dedupe_redeliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per message id, whatever number of times the log delivered it."""
    return dedupe_messages(_raw(spark, sf_dir))


def fill_event_defaults(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flat envelopes with the defaults filled only inside present members."""
    return defaulted_messages(_raw(spark, sf_dir)).select(
        "log_partition",
        "log_offset",
        "has_account",
        "has_txn",
        "account_id",
        "active_card",
        "available_limit",
        "transaction_id",
        "txn_account_id",
        "merchant",
        "amount",
        "time",
    )


def rank_in_key(keyed: DataFrame, hot_rows: int = HOT_ROWS, chunk_span: int = CHUNK_SPAN):
    """Add ``seq_in_key``: 1-based rank by (log_partition, log_offset) within the key."""
    return running_aggregates(
        keyed,
        ["key"],
        list(PARTITION_ORDER),
        _chunk_for(PARTITION_ORDER, chunk_span),
        [Running("count", F.lit(1), "seq_in_key", inclusive=True)],
        hot_rows=hot_rows,
    )


def key_auth_inputs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Route each message to its key and number it within the key."""
    keyed = keyed_messages(_raw(spark, sf_dir)).select(*MESSAGE_ID, "key")
    return rank_in_key(keyed).select(
        *MESSAGE_ID, F.col("key").alias("account_id"), F.col("seq_in_key").cast("long")
    )


def producer_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per gateway: messages, redelivered copies, invalid and late messages."""
    flat = flatten_envelopes(_raw(spark, sf_dir), *MESSAGE_ID, "ingested_at", "producer")
    late = F.col("has_txn") & (
        seconds_between("ingested_at", "time") > F.lit(float(LATE_AFTER_S))
    )
    per_message = flat.groupBy(*MESSAGE_ID).agg(
        F.first("producer").alias("producer"),
        F.count(F.lit(1)).alias("deliveries"),
        F.first(envelope_problem().isNotNull()).alias("invalid"),
        F.first(F.coalesce(late, F.lit(False))).alias("late"),
    )
    return per_message.groupBy("producer").agg(
        F.count(F.lit(1)).alias("messages"),
        (F.sum("deliveries") - F.count(F.lit(1))).alias("copies"),
        F.count(F.when(F.col("invalid"), 1)).alias("invalid"),
        F.count(F.when(F.col("late"), 1)).alias("late"),
    )


def keys_split_across_partitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keys whose messages lie in more than one log partition."""
    keyed = keyed_messages(_raw(spark, sf_dir))
    return (
        keyed.groupBy(F.col("key").alias("account_id"))
        .agg(
            F.sort_array(F.collect_set("log_partition")).alias("partitions"),
            F.count(F.lit(1)).alias("messages"),
        )
        .where(F.size("partitions") > 1)
    )


def busiest_keys(spark: SparkSession, sf_dir: str, top: int = 20) -> DataFrame:
    """The routing keys with most messages and their share of the log."""
    keyed = keyed_messages(_raw(spark, sf_dir))
    counts = keyed.groupBy(F.col("key").alias("account_id")).agg(
        F.count(F.lit(1)).alias("messages")
    )
    total = counts.select(F.sum("messages")).scalar()
    ranked = counts.orderBy(F.col("messages").desc(), F.col("account_id").asc()).limit(top)
    return ranked.select(
        F.row_number()
        .over(Window.orderBy(F.col("messages").desc(), F.col("account_id").asc()))
        .cast("int")
        .alias("rank"),
        "account_id",
        "messages",
        (F.col("messages") / total).alias("share"),
    )


def partition_order_report(
    spark: SparkSession, sf_dir: str, chunk_span: int = CHUNK_SPAN
) -> DataFrame:
    """Per log partition: load, distinct keys and how often ingestion time goes backwards."""
    msgs = defaulted_messages(_raw(spark, sf_dir)).withColumn(
        "key", F.when(F.col("has_account") | F.col("has_txn"), routing_key())
    )
    with_max = running_aggregates(
        msgs.select("log_partition", "log_offset", "ingested_at", "key"),
        ["log_partition"],
        ["log_offset"],
        F.floor(F.col("log_offset") / F.lit(chunk_span)),
        [Running("max", F.col("ingested_at"), "_max_before", inclusive=False)],
    )
    return with_max.groupBy("log_partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("key").alias("keys"),
        F.count(F.when(F.col("ingested_at") < F.col("_max_before"), 1)).alias("backwards"),
        F.min("log_offset").alias("min_offset"),
        F.max("log_offset").alias("max_offset"),
    )


def _timed_messages(raw: DataFrame) -> DataFrame:
    return (
        defaulted_messages(raw)
        .where(F.col("has_txn") & F.col("time").isNotNull())
        .withColumn("lag", seconds_between("ingested_at", "time"))
    )


def ingestion_lag_by_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per hour of arrival: transactions, lagging (> 300 s), clock-ahead and the worst lag."""
    timed = _timed_messages(_raw(spark, sf_dir))
    return timed.groupBy(utc_hour("ingested_at").alias("ingest_hour")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count(F.when(F.col("lag") > LATE_AFTER_S, 1)).alias("lagging"),
        F.count(F.when(F.col("lag") < 0, 1)).alias("negative"),
        F.max("lag").alias("max_lag_seconds"),
    )


def approx_lag_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of ingestion lag per log partition (rank error 1e-4)."""
    timed = _timed_messages(_raw(spark, sf_dir))
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], 10000)
    return (
        timed.groupBy("log_partition")
        .agg(q.alias("q"))
        .select(
            "log_partition",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def valid_defaulted(raw: DataFrame) -> DataFrame:
    """Distinct valid messages with defaults and routing key (``key``)."""
    return (
        defaulted_messages(raw)
        .where(envelope_problem().isNull())
        .withColumn("key", routing_key())
    )


def transaction_id_reuse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Transaction ids (as sent, without defaults) carried by two or more messages."""
    raw = _raw(spark, sf_dir)
    flat = flatten_envelopes(dedupe_messages(raw), *MESSAGE_ID)
    valid = flat.where(envelope_problem().isNull()).where(
        F.col("has_txn") & F.col("transaction_id").isNotNull()
    )
    keyed = fill_defaults(valid.withColumn("_raw_id", F.col("transaction_id"))).withColumn(
        "key", routing_key()
    )
    return (
        keyed.groupBy(F.col("_raw_id").alias("transaction_id"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.countDistinct("key").alias("keys"),
            F.countDistinct("amount").alias("amounts"),
        )
        .where(F.col("messages") >= 2)
    )


def state_snapshot_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Saved keys holding an account while the new log sends another account record."""
    raw = _raw(spark, sf_dir)
    saved = read_auth_state(spark, table(sf_dir, "auth_state")).where(
        F.col("account").isNotNull()
    )
    accounts = valid_defaulted(raw).where(F.col("has_account"))
    seq = F.struct(*[F.col(c) for c in INPUT_ORDER])
    incoming = accounts.groupBy(F.col("key").alias("account_id")).agg(
        F.min_by(F.struct("active_card", "available_limit"), seq).alias("first"),
        F.count(F.lit(1)).alias("records"),
    )
    joined = saved.join(incoming, "account_id", "inner")
    differs = ~(
        F.col("account.active_card").eqNullSafe(F.col("first.active_card"))
        & F.col("account.available_limit").eqNullSafe(F.col("first.available_limit"))
    )
    return joined.select(
        "account_id",
        F.col("account.active_card").alias("saved_active_card"),
        F.col("account.available_limit").alias("saved_available_limit"),
        F.col("first.active_card").alias("incoming_active_card"),
        F.col("first.available_limit").alias("incoming_available_limit"),
        "records",
        differs.alias("differs"),
    )
