"""Batch authorization of the typed message log.

Every distinct, valid message gets one verdict: the codes of the rules it
breaks, judged on its key's state before it in offset order. Invalid messages
(no member, or a transaction without time) are quarantined with a reason and
change no state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardauth.functions.rules import Rule, default_rules, violations
from cardauth.operators.history import attach_history
from cardauth.operators.keying import envelope_problem, fill_defaults, flatten_envelopes, key_events
from cardauth.schema import DEFAULT_INTERVAL_S, DEFAULT_MAX_TXNS
from cardauth.session import run_folder
from cardauth.sources.inputs import MESSAGE_ID, read_auth_inputs, read_auth_state, table

# Arrival order of one key: the log offset (a key's messages share a log
# partition; the partition only breaks ties for keys that span several).
INPUT_ORDER = ("log_offset", "log_partition")
# Order for the original keying, where the default key gathers messages of
# every partition: partition first, then offset.
PARTITION_ORDER = ("log_partition", "log_offset")

# Keys with more messages than this are split into offset ranges of
# CHUNK_SPAN so that no single task holds a hot key's whole history.
HOT_ROWS = 250_000
CHUNK_SPAN = 250_000

_PASSTHROUGH = ("log_partition", "log_offset", "ingested_at")


def _chunk_for(order: Sequence[str], chunk_span: int) -> Column:
    if tuple(order) == PARTITION_ORDER:
        return F.col("log_partition").cast("long") * F.lit(1 << 40) + F.floor(
            F.col("log_offset") / F.lit(chunk_span)
        ).cast("long")
    return F.floor(F.col(order[0]) / F.lit(chunk_span)).cast("long")


def input_events(
    raw: DataFrame, honor_account_id: bool = True, keep: Sequence[str] = ()
) -> DataFrame:
    """Valid messages as flat, defaulted, keyed events (copies not yet removed)."""
    flat = flatten_envelopes(raw, *_PASSTHROUGH, *keep)
    valid = flat.where(envelope_problem().isNull())
    return key_events(fill_defaults(valid), honor_account_id)


def invalid_messages(raw: DataFrame) -> DataFrame:
    """Distinct messages that cannot get a verdict, with the reason."""
    flat = flatten_envelopes(raw, *MESSAGE_ID)
    return (
        flat.select(*MESSAGE_ID, envelope_problem().alias("reason"))
        .where(F.col("reason").isNotNull())
        .dropDuplicates(list(MESSAGE_ID))
    )


def input_context(
    raw: DataFrame,
    *,
    interval_s: int = DEFAULT_INTERVAL_S,
    initial_state: DataFrame | None = None,
    honor_account_id: bool = True,
    hot_rows: int = HOT_ROWS,
    chunk_span: int = CHUNK_SPAN,
    only_keys: DataFrame | None = None,
    window: bool = True,
    order: Sequence[str] | None = None,
    keep: Sequence[str] = (),
    judged_before: DataFrame | None = None,
    more_intervals_s: Sequence[int] = (),
) -> DataFrame:
    """Every distinct valid message with its key's state before it.

    ``only_keys`` (a frame with ``account_id``) restricts the job to those
    keys before any history is computed; a key's history depends only on its
    own events, so the restriction changes no verdict. ``window`` says whether
    the anchored window is part of that state. ``order`` is the order of a key's
    messages, if not the usual one. ``keep`` names further columns of ``raw``
    that stay with the events. ``judged_before`` (account_id, log_partition, last_offset) says how
    far each account's messages are judged already; those up to there are copies and left out.
    ``more_intervals_s`` are further intervals whose windows are added.
    """
    order = order or (INPUT_ORDER if honor_account_id else PARTITION_ORDER)
    events = input_events(raw, honor_account_id, keep)
    if only_keys is not None:
        events = events.join(only_keys.select("account_id"), "account_id", "left_semi")
    if judged_before is not None:
        events = events.join(judged_before, ["account_id", "log_partition"], "left")
        events = events.where("last_offset IS NULL OR log_offset > last_offset").drop("last_offset")
    return attach_history(
        events,
        order,
        interval_s=interval_s,
        initial_state=initial_state,
        chunk=_chunk_for(order, chunk_span),
        hot_rows=hot_rows,
        window=window,
        more_intervals_s=more_intervals_s,
    )


def shown_account() -> tuple[Column, Column]:
    """Account columns shown with a verdict: incoming, else stored, else null."""
    active = F.when(F.col("has_account"), F.col("active_card")).when(
        F.col("prior_exists"), F.col("prior_active_card")
    )
    limit = F.when(F.col("has_account"), F.col("available_limit")).when(
        F.col("prior_exists"), F.col("prior_available_limit")
    )
    return active, limit


def judge(
    raw: DataFrame,
    *,
    interval_s: int = DEFAULT_INTERVAL_S,
    max_txns: int = DEFAULT_MAX_TXNS,
    rules: Sequence[Rule] | None = None,
    **context,
) -> DataFrame:
    """Context plus ``violations`` for every distinct valid message.

    ``context`` holds further arguments of :func:`input_context`.
    """
    ctx = input_context(raw, interval_s=interval_s, **context)
    rule_list = list(rules) if rules is not None else default_rules(interval_s, max_txns)
    active, limit = shown_account()
    return ctx.withColumn("violations", violations(rule_list)).withColumn(
        "shown_active_card", active
    ).withColumn("shown_available_limit", limit)


def written_judgement(
    spark: SparkSession, raw: DataFrame, name: str, columns: Sequence[str] = ("*",), **kw
) -> DataFrame:
    """``columns`` of ``judge(raw, **kw)`` written once to a fresh table and read back.

    For jobs that read the judged events several times (running aggregates
    read their input more than once): the history is computed once, and the
    table under the shared folder cuts the lineage, so a lost executor does
    not send the job back through the whole history.
    """
    path = f"{run_folder(spark, name)}/judged"
    judge(raw, **kw).select(*columns).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def verdict_rows(judged: DataFrame, *more: str) -> DataFrame:
    """The verdict record: columns ``more``, message id, key, shown account and codes."""
    return judged.select(
        *more,
        "log_partition",
        "log_offset",
        "account_id",
        F.col("shown_active_card").alias("active_card"),
        F.col("shown_available_limit").alias("available_limit"),
        "violations",
    )


def authorize_log(
    raw: DataFrame,
    out_dir: str,
    *,
    interval_s: int = DEFAULT_INTERVAL_S,
    max_txns: int = DEFAULT_MAX_TXNS,
    initial_state: DataFrame | None = None,
    hot_rows: int = HOT_ROWS,
    chunk_span: int = CHUNK_SPAN,
) -> tuple[str, str]:
    """Write verdicts and quarantined messages as parquet tables under ``out_dir``.

    Returns the two table paths.
    """
    verdict_path = f"{out_dir}/verdicts"
    quarantine_path = f"{out_dir}/quarantine"
    invalid_messages(raw).write.mode("overwrite").parquet(quarantine_path)
    judged = judge(
        raw,
        interval_s=interval_s,
        max_txns=max_txns,
        initial_state=initial_state,
        hot_rows=hot_rows,
        chunk_span=chunk_span,
    )
    verdict_rows(judged).write.mode("overwrite").parquet(verdict_path)
    return verdict_path, quarantine_path


# ---------------------------------------------------------------------------
# Jobs over a folder of tables: (spark, folder) -> DataFrame
# ---------------------------------------------------------------------------


def authorize_inputs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flagship batch job: a verdict for every message of the typed log.

    Writes the verdicts and the quarantine to a fresh folder under the shared
    checkpoint root and returns the written verdict table.
    """
    raw = read_auth_inputs(spark, table(sf_dir, "auth_inputs"))
    verdicts, _ = authorize_log(raw, run_folder(spark, "authorize_inputs"))
    return spark.read.parquet(verdicts)


def authorize_from_saved_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resume authorization from each key's saved state instead of empty state."""
    raw = read_auth_inputs(spark, table(sf_dir, "auth_inputs"))
    saved = read_auth_state(spark, table(sf_dir, "auth_state"))
    verdicts, _ = authorize_log(
        raw, run_folder(spark, "authorize_from_saved_state"), initial_state=saved
    )
    return spark.read.parquet(verdicts)


def authorize_custom_thresholds(
    spark: SparkSession, sf_dir: str, interval_s: int = 300, max_txns: int = 5
) -> DataFrame:
    """Verdicts with a user-chosen interval and burst size (300 s and 5 by default here)."""
    raw = read_auth_inputs(spark, table(sf_dir, "auth_inputs"))
    return verdict_rows(judge(raw, interval_s=interval_s, max_txns=max_txns))


def authorize_reference_keying(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdicts with the original keying: every account record lands on the default key."""
    raw = read_auth_inputs(spark, table(sf_dir, "auth_inputs"))
    return verdict_rows(judge(raw, honor_account_id=False))


def validate_auth_inputs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Messages that cannot get a verdict, written to a quarantine table."""
    raw = read_auth_inputs(spark, table(sf_dir, "auth_inputs"))
    path = f"{run_folder(spark, 'validate_auth_inputs')}/quarantine"
    invalid_messages(raw).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
