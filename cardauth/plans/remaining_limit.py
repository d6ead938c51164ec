"""Authorization against what is left of a limit.

The usual verdicts compare each amount with the account's whole limit, however much was
spent before. Here every approved transaction uses up its amount, so an account can't
overspend. Whether one is approved depends on all that were approved before it, so an
account's messages are read one after the other: each task goes through its sorted rows and
remembers a single number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardauth.operators.window_tree import changes
from cardauth.plans.authorize import PARTITION_ORDER, invalid_messages, judge
from cardauth.schema import CODES, INSUFFICIENT_LIMIT
from cardauth.session import run_folder
from cardauth.sources.inputs import read_auth_inputs, table


def spend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add what is left of the limit before and after each row; rows are sorted by account and arrival."""
    account = left = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column("account_id")
        first = np.concatenate(([keys[0].as_py() != account], changes(keys)))
        columns = (batch.column(name).to_pylist() for name in ("opening_limit", "charge", "otherwise_approved"))
        before, after = [], []
        for new, opening, charge, approved in zip(first.tolist(), *columns, strict=True):
            if new:
                left = None
            before.append(left)
            if opening is not None:
                left = opening
            elif approved and charge <= left:
                left -= charge
            after.append(left)
        account = keys[-1].as_py()
        yield batch.append_column("before", pa.array(before, pa.int64())).append_column(
            "remaining", pa.array(after, pa.int64())
        )


def against_remaining_limit(judged: DataFrame) -> DataFrame:
    """Verdicts with ``remaining``, the limit left after each message; null while no account is stored.

    ``judged`` are messages with their usual verdicts, in the order of log partition and
    offset. Only the code of insufficient limits can differ. A negative amount gives limit back.
    """
    codes = F.array(*[F.lit(code) for code in CODES])
    other = F.array_remove("violations", INSUFFICIENT_LIMIT)
    charged = F.col("has_txn") & F.col("prior_exists")
    rows = judged.select(
        *PARTITION_ORDER,
        "account_id",
        other.alias("other"),
        F.when(F.col("has_account") & ~F.col("prior_exists"), F.col("available_limit")).cast("long").alias("opening_limit"),
        F.when(charged, F.col("amount")).cast("long").alias("charge"),
        (charged & (F.size(other) == 0)).alias("otherwise_approved"),
    )
    schema = rows.schema.add("before", "long").add("remaining", "long")
    rows = rows.repartition("account_id").sortWithinPartitions("account_id", *PARTITION_ORDER)
    rows = rows.mapInArrow(spend, schema)
    short = F.coalesce(F.col("charge") > F.col("before"), F.lit(False))
    broken = F.filter(
        codes, lambda code: F.array_contains("other", code) | ((code == INSUFFICIENT_LIMIT) & short)
    )
    return rows.select(*PARTITION_ORDER, "account_id", broken.alias("violations"), "remaining")


def authorize_against_remaining_limit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdicts under which no account can spend more than its limit; invalid messages go to a quarantine table."""
    raw = read_auth_inputs(spark, table(sf_dir, "auth_inputs"))
    out = run_folder(spark, "authorize_against_remaining_limit")
    invalid_messages(raw).write.parquet(f"{out}/quarantine")
    against_remaining_limit(judge(raw, order=PARTITION_ORDER)).write.parquet(f"{out}/verdicts")
    return spark.read.parquet(f"{out}/verdicts")
