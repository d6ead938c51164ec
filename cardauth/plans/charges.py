"""Card use by transaction time: what rules that follow arrival order and fixed windows miss."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardauth.operators.running import Running, running_aggregates
from cardauth.plans.authorize import CHUNK_SPAN, HOT_ROWS, PARTITION_ORDER, _chunk_for, written_judgement
from cardauth.schema import DEFAULT_INTERVAL_S, DOUBLED_TRANSACTION, HIGH_FREQUENCY_SMALL_INTERVAL
from cardauth.sources.inputs import read_auth_inputs, table

#: Accounts are cut into spans of so many seconds. Transactions near a border are seen from both sides.
SPAN_S = 3600


def in_spans(txns: DataFrame, before_s: int, after_s: int) -> DataFrame:
    """Add ``micros``, ``span`` and ``own``: each row once for its own span, and for others nearby.

    A row is nearby if it lies up to ``before_s`` before a span's start or ``after_s`` after its end.
    """
    size = F.lit(SPAN_S * 1_000_000)

    def span(shift_s: int) -> Column:
        return F.floor((F.unix_micros("time") + F.lit(shift_s * 1_000_000)) / size).cast("long")

    near = F.array_distinct(F.array(span(0), span(before_s), span(-after_s)))
    rows = txns.withColumn("micros", F.unix_micros("time")).withColumn("span", F.explode(near))
    return rows.withColumn("own", F.col("span") == span(0))


def busiest_intervals(judged: DataFrame, interval_s: int = DEFAULT_INTERVAL_S, max_txns: int = 3) -> DataFrame:
    """Per account, the most transactions in any ``interval_s`` seconds, end excluded."""
    txns = judged.where("has_txn").select("account_id", "time", "violations")
    ahead = Window.partitionBy("account_id", "span").orderBy("micros").rangeBetween(0, interval_s * 1_000_000 - 1)
    counted = in_spans(txns, 0, interval_s).withColumn("n", F.count("*").over(ahead)).where("own")
    flagged = F.count_if(F.array_contains("violations", HIGH_FREQUENCY_SMALL_INTERVAL))
    best = F.max(F.struct("n", (-F.col("micros")).alias("back")))
    found = counted.groupBy("account_id").agg(F.count("*").alias("transactions"), best.alias("best"), flagged.alias("flagged"))
    return found.select(
        "account_id",
        "transactions",
        F.col("best.n").alias("peak"),
        F.timestamp_micros(-F.col("best.back")).alias("peak_start"),
        "flagged",
        ((F.col("best.n") > max_txns) & (F.col("flagged") == 0)).alias("missed"),
    )


def peak_transaction_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each account's busiest 120 seconds, wherever they begin, and whether the frequency rule saw them."""
    raw = read_auth_inputs(spark, table(sf_dir, "auth_inputs"))
    columns = ["has_txn", "account_id", "time", "violations"]
    return busiest_intervals(written_judgement(spark, raw, "peak_transaction_rate", columns))


REPEATS = pa.schema(
    [
        ("log_partition", pa.int32()),
        ("log_offset", pa.int64()),
        ("account_id", pa.string()),
        ("matches", pa.int64()),
        ("earlier_partition", pa.int32()),
        ("earlier_offset", pa.int64()),
        ("others_between", pa.int64()),
        ("flagged", pa.bool_()),
    ]
)
REPEATS_DDL = (
    "log_partition int, log_offset long, account_id string, matches long, earlier_partition int, "
    "earlier_offset long, others_between long, flagged boolean"
)


def earlier_matches(same: Sequence[str], width: int):
    """mapInArrow body: the earlier matches of rows sorted by the columns ``same`` and by arrival."""
    columns = ("place", "micros", "own", "log_partition", "log_offset", "account_id", "flagged")

    def run(batches):
        group, times, arrived = None, [], []
        for batch in batches:
            found = []
            groups = zip(*(batch.column(c).to_pylist() for c in same), strict=True)
            for key, row in zip(groups, zip(*(batch.column(c).to_pylist() for c in columns), strict=True), strict=True):
                if key != group:
                    group, times, arrived = key, [], []
                at, now, own, partition, offset, account, flagged = row
                matches = bisect_left(times, now + width) - bisect_right(times, now - width)
                if own and matches:
                    last = next(one for one in reversed(arrived) if abs(one[1] - now) < width)
                    found.append((partition, offset, account, matches, last[3], last[4], at - last[0] - 1, flagged))
                insort(times, now)
                arrived.append(row)
            yield pa.RecordBatch.from_pylist([dict(zip(REPEATS.names, one, strict=True)) for one in found], REPEATS)

    return run


def repeats_from(judged: DataFrame, interval_s: int = DEFAULT_INTERVAL_S) -> DataFrame:
    """Transactions with an earlier one of the same account, merchant and amount close in time.

    ``matches`` counts those that arrived before, whatever their ids and their verdicts. The
    one that arrived last is named, with the number of the account's transactions in between.
    """
    txns = judged.where("has_txn").select(
        *PARTITION_ORDER, "account_id", "merchant", "amount", "time",
        F.array_contains("violations", DOUBLED_TRANSACTION).alias("flagged"),
    )
    chunk = _chunk_for(PARTITION_ORDER, CHUNK_SPAN)
    place = Running("count", F.lit(1), "place")
    txns = running_aggregates(txns, ["account_id"], PARTITION_ORDER, chunk, [place], hot_rows=HOT_ROWS)
    same = ["account_id", "merchant", "amount", "span"]
    width = interval_s * 1_000_000
    in_time = Window.partitionBy(*same).orderBy("micros")
    since, until = F.col("micros") - F.lag("micros").over(in_time), F.lead("micros").over(in_time) - F.col("micros")
    # only charges with a match on either side leave the JVM
    spans = in_spans(txns, interval_s, interval_s).drop("time").withColumn("nearest", F.least(since, until))
    near = spans.where(F.col("nearest") < width).drop("nearest")
    return near.sortWithinPartitions(*same, "place").mapInArrow(earlier_matches(same, width), REPEATS_DDL)


def repeated_charges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every charge that repeats an earlier one within 120 seconds, also where the duplicate rule can't see it."""
    raw = read_auth_inputs(spark, table(sf_dir, "auth_inputs"))
    columns = [*PARTITION_ORDER, "has_txn", "account_id", "merchant", "amount", "time", "violations"]
    return repeats_from(written_judgement(spark, raw, "repeated_charges", columns))
