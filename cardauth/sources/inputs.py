"""The typed message log (``auth_inputs``) and the saved-state table.

Messages are identified by ``(log_partition, log_offset)``; redelivered copies
share every value. Arrival order within a key is the offset order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardauth.schema import ACCOUNT_STATE_SCHEMA, AUTH_INPUTS_SCHEMA, VIOLATION_CODES_SCHEMA

MESSAGE_ID = ("log_partition", "log_offset")


def read_auth_inputs(spark: SparkSession, path: str) -> DataFrame:
    """Read the message log with its declared schema."""
    return spark.read.schema(AUTH_INPUTS_SCHEMA).parquet(path)


def read_auth_state(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved per-key state table."""
    return spark.read.schema(ACCOUNT_STATE_SCHEMA).parquet(path)


def read_violation_codes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(VIOLATION_CODES_SCHEMA).parquet(path)


def dedupe_messages(df: DataFrame) -> DataFrame:
    """One row per message id. Copies are equal, so which one survives is irrelevant."""
    return df.dropDuplicates(list(MESSAGE_ID))


def table(sf_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of parquet tables."""
    return f"{sf_dir.rstrip('/')}/{name}.parquet"


