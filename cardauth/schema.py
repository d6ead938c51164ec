"""Record layouts, defaults and verdict codes shared by every job.

All times are UTC. Inside the engine a transaction time travels as epoch
microseconds (``time_us``) so that window arithmetic stays integral.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Defaults used when a present member leaves a field out.
DEFAULT_ACCOUNT_ID = "default-account-id"
DEFAULT_TRANSACTION_ID = "default-transaction-id"
DEFAULT_ACTIVE_CARD = False
DEFAULT_AVAILABLE_LIMIT = 0
DEFAULT_AMOUNT = 0

# Frequency and duplicate thresholds of the built-in rules.
DEFAULT_INTERVAL_S = 120
DEFAULT_MAX_TXNS = 3

# The six verdict codes, in the order they take inside a verdict.
ACCOUNT_ALREADY_INITIALIZED = "ACCOUNT_ALREADY_INITIALIZED"
ACCOUNT_NOT_INITIALIZED = "ACCOUNT_NOT_INITIALIZED"
CARD_NOT_ACTIVE = "CARD_NOT_ACTIVE"
INSUFFICIENT_LIMIT = "INSUFFICIENT_LIMIT"
HIGH_FREQUENCY_SMALL_INTERVAL = "HIGH_FREQUENCY_SMALL_INTERVAL"
DOUBLED_TRANSACTION = "DOUBLED_TRANSACTION"
CODES = (
    ACCOUNT_ALREADY_INITIALIZED,
    ACCOUNT_NOT_INITIALIZED,
    CARD_NOT_ACTIVE,
    INSUFFICIENT_LIMIT,
    HIGH_FREQUENCY_SMALL_INTERVAL,
    DOUBLED_TRANSACTION,
)
NO_VIOLATION = "NONE"

ACCOUNT_TYPE = T.StructType(
    [
        T.StructField("account_id", T.StringType()),
        T.StructField("active_card", T.BooleanType()),
        T.StructField("available_limit", T.IntegerType()),
    ]
)

TRANSACTION_TYPE = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("merchant", T.StringType()),
        T.StructField("amount", T.IntegerType()),
        T.StructField("time", T.TimestampType()),
    ]
)

# Typed envelopes from a partitioned message log.
AUTH_INPUTS_SCHEMA = T.StructType(
    [
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("producer", T.StringType()),
        T.StructField("account", ACCOUNT_TYPE),
        T.StructField("transaction", TRANSACTION_TYPE),
    ]
)

# Raw JSON lines of log files.
AUTH_LINES_SCHEMA = T.StructType(
    [
        T.StructField("log_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("file_modified_at", T.TimestampType()),
    ]
)

STORED_ACCOUNT_TYPE = T.StructType(
    [
        T.StructField("active_card", T.BooleanType()),
        T.StructField("available_limit", T.IntegerType()),
    ]
)

# Per-key state saved by an earlier run.
ACCOUNT_STATE_SCHEMA = T.StructType(
    [
        T.StructField("account_id", T.StringType()),
        T.StructField("account", STORED_ACCOUNT_TYPE),
        T.StructField("last_transaction", TRANSACTION_TYPE),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_count", T.LongType()),
        T.StructField("saved_at", T.TimestampType()),
    ]
)

VIOLATION_CODES_SCHEMA = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("rule_order", T.IntegerType()),
        T.StructField("applies_to", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

# Flat event columns every job hands to the history engine, after defaults.
EVENT_COLUMNS = (
    "account_id",
    "has_account",
    "has_txn",
    "active_card",
    "available_limit",
    "transaction_id",
    "txn_account_id",
    "merchant",
    "amount",
    "time",
)

# Columns the history engine adds: the key's state before each event.
CONTEXT_COLUMNS = (
    "prior_exists",
    "prior_active_card",
    "prior_available_limit",
    "prev_exists",
    "prev_transaction_id",
    "prev_txn_account_id",
    "prev_merchant",
    "prev_amount",
    "prev_time",
    "window_start",
    "window_count",
)
