"""Flattening, validity, defaults and routing of authorization events.

These are row-local column expressions: they never shuffle and Catalyst can
push them into the scan's projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardauth.schema import (
    DEFAULT_ACCOUNT_ID,
    DEFAULT_ACTIVE_CARD,
    DEFAULT_AMOUNT,
    DEFAULT_AVAILABLE_LIMIT,
    DEFAULT_TRANSACTION_ID,
)

EMPTY_EVENT = "empty_event"
MISSING_TIME = "missing_time"

MEMBER_COLUMNS = (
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


def flatten_envelopes(df: DataFrame, *passthrough: str) -> DataFrame:
    """Typed envelopes (``account`` / ``transaction`` structs) as flat columns."""
    acct = F.col("account")
    txn = F.col("transaction")
    return df.select(
        *passthrough,
        acct.isNotNull().alias("has_account"),
        txn.isNotNull().alias("has_txn"),
        acct["account_id"].alias("account_id"),
        acct["active_card"].alias("active_card"),
        acct["available_limit"].alias("available_limit"),
        txn["transaction_id"].alias("transaction_id"),
        txn["account_id"].alias("txn_account_id"),
        txn["merchant"].alias("merchant"),
        txn["amount"].alias("amount"),
        txn["time"].alias("time"),
    )


def envelope_problem() -> Column:
    """Why a flat event cannot get a verdict, or null when it can."""
    return (
        F.when(~F.col("has_account") & ~F.col("has_txn"), F.lit(EMPTY_EVENT))
        .when(F.col("has_txn") & F.col("time").isNull(), F.lit(MISSING_TIME))
    )


def fill_defaults(df: DataFrame) -> DataFrame:
    """Fill missing ids, flag, limit and amount, only inside a present member."""
    acc = F.col("has_account")
    txn = F.col("has_txn")
    return (
        df.withColumn(
            "account_id", F.when(acc, F.coalesce("account_id", F.lit(DEFAULT_ACCOUNT_ID)))
        )
        .withColumn(
            "active_card", F.when(acc, F.coalesce("active_card", F.lit(DEFAULT_ACTIVE_CARD)))
        )
        .withColumn(
            "available_limit",
            F.when(acc, F.coalesce("available_limit", F.lit(DEFAULT_AVAILABLE_LIMIT))),
        )
        .withColumn(
            "transaction_id",
            F.when(txn, F.coalesce("transaction_id", F.lit(DEFAULT_TRANSACTION_ID))),
        )
        .withColumn(
            "txn_account_id", F.when(txn, F.coalesce("txn_account_id", F.lit(DEFAULT_ACCOUNT_ID)))
        )
        .withColumn("merchant", F.when(txn, F.col("merchant")))
        .withColumn("amount", F.when(txn, F.coalesce("amount", F.lit(DEFAULT_AMOUNT))))
        .withColumn("time", F.when(txn, F.col("time")))
    )


def routing_key(honor_account_id: bool = True) -> Column:
    """The key whose history an event belongs to (after defaults).

    An event with an account member goes to that account's id (or, with
    ``honor_account_id=False``, always to the default account); otherwise to
    the transaction's account id.
    """
    if honor_account_id:
        return F.when(F.col("has_account"), F.col("account_id")).otherwise(
            F.col("txn_account_id")
        )
    return F.when(F.col("has_account"), F.lit(DEFAULT_ACCOUNT_ID)).otherwise(
        F.col("txn_account_id")
    )


def key_events(df: DataFrame, honor_account_id: bool = True) -> DataFrame:
    """Replace the account member's id with the routing key in ``account_id``."""
    return df.withColumn("account_id", routing_key(honor_account_id))
