"""Reports over verdicts: counts, rankings and per-account / per-merchant summaries.

Reports on verdicts start from :func:`cardauth.plans.authorize.judge` (one verdict
per distinct valid message), others from the valid messages, and add aggregations. Code counts are computed as
conditional sums in a single aggregate and then unpivoted, so the verdicts
are scanned once per report; top-k reports use Spark's distributed
``orderBy().limit()``.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardauth.functions.rules import Rule, default_rules, violations
from cardauth.functions.timefmt import seconds_between, utc_date, utc_hour
from cardauth.operators.running import Running, running_aggregates
from cardauth.plans.authorize import (
    CHUNK_SPAN,
    HOT_ROWS,
    INPUT_ORDER,
    PARTITION_ORDER,
    _chunk_for,
    judge,
    written_judgement,
)
from cardauth.plans.messages import valid_defaulted
from cardauth.schema import (
    CARD_NOT_ACTIVE,
    CODES,
    DOUBLED_TRANSACTION,
    HIGH_FREQUENCY_SMALL_INTERVAL,
    NO_VIOLATION,
)
from cardauth.sources.inputs import read_auth_inputs, read_violation_codes, table


def _judged(spark: SparkSession, sf_dir: str, **kw) -> DataFrame:
    return judge(read_auth_inputs(spark, table(sf_dir, "auth_inputs")), **kw)


def _messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct valid messages with defaults, for reports that need no history."""
    valid = valid_defaulted(read_auth_inputs(spark, table(sf_dir, "auth_inputs")))
    return valid.withColumn("account_id", F.col("key"))


def _codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_violation_codes(spark, table(sf_dir, "violation_codes"))


def flagged() -> Column:
    return F.size("violations") > 0


def carries(code: str) -> Column:
    return F.array_contains("violations", code)


def _code_sums(codes=CODES, with_none: bool = True) -> list[Column]:
    sums = [F.count(F.when(carries(c), 1)).alias(c) for c in codes]
    if with_none:
        sums.append(F.count(F.when(~flagged(), 1)).alias(NO_VIOLATION))
    return sums


def _unpivot_codes(df: DataFrame, ids: list[str], codes) -> DataFrame:
    return df.unpivot(ids, list(codes), "code", "events")


def _ranked(df: DataFrame, order: list[Column], top: int) -> DataFrame:
    """Top ``top`` rows by ``order`` with a unique 1-based ``rank``."""
    return df.orderBy(*order).limit(top).withColumn(
        "rank", F.row_number().over(Window.orderBy(*order)).cast("int")
    )


# ---------------------------------------------------------------------------


def violation_counts_from(judged: DataFrame, codes: DataFrame) -> DataFrame:
    counts = _unpivot_codes(
        judged.agg(*_code_sums()).withColumn("_one", F.lit(1)), ["_one"], [*CODES, NO_VIOLATION]
    )
    table_codes = codes.select("code", "rule_order").unionByName(
        codes.sparkSession.range(1).select(
            F.lit(NO_VIOLATION).alias("code"), F.lit(0).cast("int").alias("rule_order")
        )
    )
    # Codes of the table that no built-in rule produces count 0.
    return table_codes.join(F.broadcast(counts.drop("_one")), "code", "left").select(
        "code", "rule_order", F.coalesce("events", F.lit(0)).cast("long").alias("events")
    )


def violation_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdicts per violation code over the whole log, plus those with none."""
    return violation_counts_from(_judged(spark, sf_dir), _codes(spark, sf_dir))


def daily_violation_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdicts per ingestion day and code, with the code's share of the day."""
    judged = _judged(spark, sf_dir)
    per_day = judged.groupBy(utc_date("ingested_at").alias("ingest_date")).agg(
        F.count(F.lit(1)).alias("_total"), *_code_sums()
    )
    long = _unpivot_codes(per_day, ["ingest_date", "_total"], [*CODES, NO_VIOLATION])
    return long.where(F.col("events") > 0).select(
        "ingest_date",
        "code",
        F.col("events").cast("long"),
        (F.col("events") / F.col("_total")).alias("share"),
    )


def account_risk_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per account: events, account records, transactions and flagged spend."""
    judged = _judged(spark, sf_dir)
    flagged_txn = F.col("has_txn") & flagged()
    return judged.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("has_account"), 1)).alias("account_records"),
        F.count(F.when(F.col("has_txn"), 1)).alias("transactions"),
        F.count(F.when(flagged_txn, 1)).alias("flagged_transactions"),
        F.coalesce(F.sum(F.when(flagged_txn, F.col("amount").cast("long"))), F.lit(0)).alias(
            "flagged_amount"
        ),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.countDistinct(F.when(F.col("has_txn"), F.col("merchant"))).alias("distinct_merchants"),
    )


def top_rejected_accounts(spark: SparkSession, sf_dir: str, top: int = 100) -> DataFrame:
    """The accounts with most flagged transactions."""
    judged = _judged(spark, sf_dir)
    per_key = judged.where(F.col("has_txn")).groupBy("account_id").agg(
        F.count(F.when(flagged(), 1)).alias("flagged"),
        F.count(F.lit(1)).alias("transactions"),
    )
    ranked = _ranked(
        per_key.where(F.col("flagged") > 0),
        [F.col("flagged").desc(), F.col("account_id").asc()],
        top,
    )
    return ranked.select("rank", "account_id", "flagged", "transactions")


def merchant_rejection_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per exact merchant text: transactions, flagged share and the two burst codes."""
    judged = _judged(spark, sf_dir)
    return (
        judged.where(F.col("has_txn"))
        .groupBy("merchant")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.count(F.when(flagged(), 1)).alias("flagged"),
            F.count(F.when(carries(DOUBLED_TRANSACTION), 1)).alias("doubled"),
            F.count(F.when(carries(HIGH_FREQUENCY_SMALL_INTERVAL), 1)).alias("high_frequency"),
        )
        .select(
            "merchant",
            "transactions",
            "flagged",
            (F.col("flagged") / F.col("transactions")).alias("rate"),
            "doubled",
            "high_frequency",
        )
    )


def top_doubled_merchants(spark: SparkSession, sf_dir: str, top: int = 20) -> DataFrame:
    """Merchants with most doubled transactions (terminals resending charges)."""
    judged = _judged(spark, sf_dir)
    per_merchant = (
        judged.where(F.col("has_txn") & F.col("merchant").isNotNull() & carries(DOUBLED_TRANSACTION))
        .groupBy("merchant")
        .agg(F.count(F.lit(1)).alias("doubled"))
    )
    ranked = _ranked(per_merchant, [F.col("doubled").desc(), F.col("merchant").asc()], top)
    return ranked.select("rank", "merchant", "doubled")


def approved_spend_per_account_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approved transactions and spend per account and day of the transaction time."""
    judged = _judged(spark, sf_dir)
    return (
        judged.where(F.col("has_txn") & ~flagged())
        .groupBy("account_id", utc_date("time").alias("txn_date"))
        .agg(
            F.count(F.lit(1)).alias("approved"),
            F.sum(F.col("amount").cast("long")).alias("amount"),
            F.max("amount").alias("max_amount"),
        )
    )


def accounts_without_account_record(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accounts that sent transactions but never an account record."""
    messages = _messages(spark, sf_dir)
    return (
        messages.groupBy("account_id")
        .agg(
            F.count(F.when(F.col("has_account"), 1)).alias("_accounts"),
            F.count(F.when(F.col("has_txn"), 1)).alias("transactions"),
            F.sum(F.when(F.col("has_txn"), F.col("amount").cast("long"))).alias("total_amount"),
            F.min(F.when(F.col("has_txn"), F.col("time"))).alias("first_time"),
            F.max(F.when(F.col("has_txn"), F.col("time"))).alias("last_time"),
        )
        .where((F.col("_accounts") == 0) & (F.col("transactions") > 0))
        .drop("_accounts")
    )


def repeated_account_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accounts sent more than one account record, and whether later ones differ."""
    seq = F.struct(*[F.col(c) for c in INPUT_ORDER])
    pair = F.struct("active_card", "available_limit")
    per_pair = (
        _messages(spark, sf_dir)
        .where(F.col("has_account"))
        .groupBy("account_id", pair.alias("pair"))
        .agg(F.count(F.lit(1)).alias("n"), F.min(seq).alias("first"))
    )
    # records equal to the stored one, the first, change nothing
    return (
        per_pair.groupBy("account_id")
        .agg(
            F.sum("n").alias("records"),
            F.min_by("pair", "first").alias("stored"),
            (F.sum("n") - F.min_by("n", "first")).alias("changed"),
            F.count(F.lit(1)).alias("distinct_pairs"),
        )
        .where(F.col("records") >= 2)
        .select(
            "account_id",
            "records",
            F.col("stored.active_card").alias("stored_active_card"),
            F.col("stored.available_limit").alias("stored_available_limit"),
            "changed",
            "distinct_pairs",
        )
    )


def violations_explained(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per verdict and violated code, with the code's description."""
    judged = _judged(spark, sf_dir)
    codes = _codes(spark, sf_dir)
    exploded = judged.select(
        "log_partition", "log_offset", "account_id", "ingested_at", F.explode("violations").alias("code")
    )
    # The code table has one row per verdict code: a fixed, tiny broadcast.
    return exploded.join(F.broadcast(codes), "code", "inner").select(
        "log_partition",
        "log_offset",
        "account_id",
        "ingested_at",
        "code",
        "rule_order",
        "applies_to",
        "description",
    )


def violation_cooccurrence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many verdicts carry each pair of codes together."""
    judged = _judged(spark, sf_dir)
    codes = _codes(spark, sf_dir)
    pairs = list(combinations(CODES, 2))
    sums = [
        F.count(F.when(carries(a) & carries(b), 1)).alias(f"{a}|{b}") for a, b in pairs
    ]
    counts = (
        judged.agg(*sums)
        .withColumn("_one", F.lit(1))
        .unpivot(["_one"], [f"{a}|{b}" for a, b in pairs], "pair", "events")
        .where(F.col("events") > 0)
        .select(
            F.split("pair", r"\|")[0].alias("x"),
            F.split("pair", r"\|")[1].alias("y"),
            "events",
        )
    )
    ranks = F.broadcast(codes.select("code", "rule_order"))
    with_ranks = counts.join(
        ranks.withColumnsRenamed({"code": "x", "rule_order": "rx"}), "x"
    ).join(ranks.withColumnsRenamed({"code": "y", "rule_order": "ry"}), "y")
    first = F.col("rx") < F.col("ry")
    return with_ranks.select(
        F.when(first, F.col("x")).otherwise(F.col("y")).alias("code_a"),
        F.when(first, F.col("y")).otherwise(F.col("x")).alias("code_b"),
        F.col("events").cast("long"),
    )


def hourly_active_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per hour of transaction time: active accounts, rejected accounts, transactions."""
    judged = _judged(spark, sf_dir)
    return (
        judged.where(F.col("has_txn"))
        .groupBy(utc_hour("time").alias("txn_hour"))
        .agg(
            F.countDistinct("account_id").alias("active"),
            F.countDistinct(F.when(flagged(), F.col("account_id"))).alias("rejected"),
            F.count(F.lit(1)).alias("transactions"),
        )
    )


def _with_txn_counter(judged: DataFrame, hot_rows: int, chunk_span: int) -> DataFrame:
    """Add ``txns_before``: the key's transactions before the event in arrival order."""
    return running_aggregates(
        judged,
        ["account_id"],
        list(INPUT_ORDER),
        F.floor(F.col("log_offset") / F.lit(chunk_span)),
        [Running("count", F.when(F.col("has_txn"), F.lit(1)), "txns_before", inclusive=False)],
        hot_rows=hot_rows,
    )


def first_rejection_per_account(
    spark: SparkSession, sf_dir: str, hot_rows: int = HOT_ROWS, chunk_span: int = CHUNK_SPAN
) -> DataFrame:
    """Each account's first flagged transaction, its codes and how many came before."""
    raw = read_auth_inputs(spark, table(sf_dir, "auth_inputs"))
    judged = _with_txn_counter(
        written_judgement(spark, raw, "first_rejection_per_account"), hot_rows, chunk_span
    )
    seq = F.struct("log_partition", "log_offset")
    first = F.min_by(F.struct("log_partition", "log_offset", "violations", "txns_before"), seq)
    return (
        judged.where(F.col("has_txn") & flagged())
        .groupBy("account_id")
        .agg(first.alias("f"))
        .select(
            "account_id",
            F.col("f.log_partition").alias("log_partition"),
            F.col("f.log_offset").alias("log_offset"),
            F.col("f.violations").alias("violations"),
            F.col("f.txns_before").cast("long").alias("prior_transactions"),
        )
    )


def inactive_card_attempts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per account with an inactive stored card: attempts, amount, merchants, last time."""
    judged = _judged(spark, sf_dir)
    return (
        judged.where(F.col("has_txn") & carries(CARD_NOT_ACTIVE))
        .groupBy("account_id")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.sum(F.col("amount").cast("long")).alias("amount"),
            F.countDistinct("merchant").alias("merchants"),
            F.max("time").alias("last_time"),
        )
    )


def merchant_name_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merchant texts that differ only in case or white space."""
    messages = _messages(spark, sf_dir)
    trimmed = F.regexp_replace("merchant", r"(?U)^\s+|\s+$", "")
    normalized = F.lower(F.regexp_replace(trimmed, r"(?U)\s+", " "))
    return (
        messages.where(F.col("has_txn") & F.col("merchant").isNotNull())
        .groupBy(normalized.alias("normalized"))
        .agg(
            F.sort_array(F.collect_set("merchant")).alias("variants"),
            F.count(F.lit(1)).alias("transactions"),
        )
        .where(F.size("variants") >= 2)
    )


def verdict_changes_under_thresholds(
    spark: SparkSession, sf_dir: str, interval_s: int = 300, max_txns: int = 5
) -> DataFrame:
    """Messages whose verdict changes with another interval and burst size."""
    base = _judged(spark, sf_dir).select(
        "log_partition", "log_offset", "account_id", F.col("violations").alias("default_violations")
    )
    custom = _judged(spark, sf_dir, interval_s=interval_s, max_txns=max_txns).select(
        "log_partition", "log_offset", F.col("violations").alias("custom_violations")
    )
    joined = base.join(custom, ["log_partition", "log_offset"], "inner").where(
        F.col("default_violations") != F.col("custom_violations")
    )
    return joined.select(
        "log_partition",
        "log_offset",
        "account_id",
        "default_violations",
        "custom_violations",
        F.array_except("custom_violations", "default_violations").alias("added"),
        F.array_except("default_violations", "custom_violations").alias("removed"),
    )


def threshold_grid(
    spark: SparkSession,
    sf_dir: str,
    intervals: tuple[int, ...] = (60, 120, 300),
    sizes: tuple[int, ...] = (2, 3, 5),
    hot_rows: int = HOT_ROWS,
    chunk_span: int = CHUNK_SPAN,
) -> DataFrame:
    """Flags of the frequency and duplicate rules under a grid of settings.

    One history pass finds the windows of all intervals; the burst sizes only change the
    rule, not the history.
    """
    first, *more = intervals
    judged = _judged(spark, sf_dir, interval_s=first, more_intervals_s=more, hot_rows=hot_rows, chunk_span=chunk_span)
    judged = judged.withColumns({f"{c}_{first}": F.col(c) for c in ("window_start", "window_count")})
    sums, rows = [], []
    for interval_s in intervals:
        # the rules read the window of the interval in turn
        judged = judged.withColumns({c: F.col(f"{c}_{interval_s}") for c in ("window_start", "window_count")})
        for n in sizes:
            rules = default_rules(interval_s, n)
            flags = {
                "high_frequency": rules[4].condition,
                "doubled": rules[5].condition,
                "rejected": F.size(violations(rules)) > 0,
            }
            names = {name: f"{name}_{interval_s}_{n}" for name in flags}
            judged = judged.withColumns({names[name]: flag for name, flag in flags.items()})
            sums += [F.count_if(column).alias(column) for column in names.values()]
            counts = [F.col(column).alias(name) for name, column in names.items()]
            rows.append(F.struct(F.lit(interval_s).alias("interval_s"), F.lit(n).alias("max_txns"), *counts))
    return judged.agg(*sums).select(F.inline(F.array(*rows)))


def apply_rules_with_user_rule(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The six rules plus a user rule flagging zero or negative amounts."""
    user = Rule("NON_POSITIVE_AMOUNT", F.col("has_txn") & (F.col("amount") <= 0))
    judged = _judged(spark, sf_dir, rules=[*default_rules(), user])
    return judged.select("log_partition", "log_offset", "account_id", "violations")


def approx_distinct_keys_per_code(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated distinct accounts hit by each code (relative error about 1%)."""
    judged = _judged(spark, sf_dir)
    est = judged.agg(
        *[
            F.approx_count_distinct(F.when(carries(c), F.col("account_id")), 0.01).alias(c)
            for c in CODES
        ]
    ).withColumn("_one", F.lit(1))
    long = est.unpivot(["_one"], list(CODES), "code", "accounts").drop("_one")
    codes = _codes(spark, sf_dir).select("code")
    return codes.join(F.broadcast(long), "code", "left").select(
        "code", F.coalesce("accounts", F.lit(0)).cast("double").alias("accounts")
    )


def approx_distinct_merchants_per_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated distinct merchants per day of transaction time (relative error about 1%)."""
    messages = _messages(spark, sf_dir)
    return (
        messages.where(F.col("has_txn") & F.col("merchant").isNotNull())
        .groupBy(utc_date("time").alias("txn_date"))
        .agg(F.approx_count_distinct("merchant", 0.01).cast("double").alias("merchants"))
    )


def late_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Transactions older than the key's previous transaction (arrived out of time order)."""
    judged = _judged(spark, sf_dir)
    late = judged.where(
        F.col("has_txn") & F.col("prev_exists") & (F.col("time") < F.col("prev_time"))
    )
    return late.select(
        "log_partition",
        "log_offset",
        "account_id",
        "time",
        F.col("prev_time").alias("previous_time"),
        seconds_between("prev_time", "time").alias("behind_seconds"),
        seconds_between("ingested_at", "time").alias("ingest_lag_seconds"),
    )


def verdicts_by_producer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per sending gateway and violation code: rejection rate and the code's share of rejections."""
    judged = _judged(spark, sf_dir, keep=["producer"])
    counts = judged.groupBy("producer").agg(
        F.count(F.lit(1)).alias("verdicts"),
        F.count(F.when(flagged(), 1)).alias("rejected"),
        *_code_sums(with_none=False),
    )
    by_code = F.create_map(*[part for code in CODES for part in (F.lit(code), F.col(code))])
    listed = _codes(spark, sf_dir).select(F.collect_set("code")).scalar()
    return (
        counts.select("producer", "verdicts", "rejected", by_code.alias("counts"), F.explode(listed).alias("code"))
        .withColumn("events", F.coalesce(F.try_element_at("counts", F.col("code")), F.lit(0)))
        .select(
            "producer",
            "code",
            "verdicts",
            "rejected",
            (F.col("rejected") / F.col("verdicts")).alias("rejection_rate"),
            "events",
            F.when(F.col("rejected") > 0, F.col("events") / F.col("rejected")).alias("code_share"),
        )
    )


def overspent_accounts(
    spark: SparkSession, sf_dir: str, hot_rows: int = HOT_ROWS, chunk_span: int = CHUNK_SPAN
) -> DataFrame:
    """Accounts whose approved spending exceeds their limit, and the transaction where it first did.

    No rule catches them, since approved amounts never lower the limit.
    """
    raw = read_auth_inputs(spark, table(sf_dir, "auth_inputs"))
    judged = written_judgement(spark, raw, "overspent_accounts")
    approved = judged.where(F.col("has_txn") & ~flagged()).select(
        "account_id", *PARTITION_ORDER, "time", "amount", F.col("prior_available_limit").alias("available_limit")
    )
    running = running_aggregates(
        approved,
        ["account_id"],
        PARTITION_ORDER,
        _chunk_for(PARTITION_ORDER, chunk_span),
        [
            Running("sum", F.col("amount").cast("long"), "spent"),
            Running("count", F.col("amount"), "nth"),
        ],
        hot_rows=hot_rows,
    )
    over = F.when(F.col("spent") > F.col("available_limit"), F.struct(*PARTITION_ORDER))
    first = F.min_by(F.struct("available_limit", *PARTITION_ORDER, "time", "spent", "nth"), over)
    return (
        running.groupBy("account_id")
        .agg(
            first.alias("first"),
            F.count(F.lit(1)).alias("approved"),
            F.sum(F.col("amount").cast("long")).alias("approved_total"),
        )
        .where(F.col("first").isNotNull())
        .select(
            "account_id",
            "first.available_limit",
            "first.log_partition",
            "first.log_offset",
            "first.time",
            "first.spent",
            (F.col("approved") - F.col("first.nth")).alias("approved_after"),
            "approved_total",
        )
    )
