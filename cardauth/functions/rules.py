"""The authorization rules as Spark column predicates.

Each rule is a boolean ``Column`` over an event and the key's state before it
(the columns added by :func:`cardauth.operators.history.attach_history`).
A null or false result means "not violated". Rules label events and never
drop them; :func:`apply_rules` evaluates all of them, with no short-circuit,
and lists the codes that fire in rule order. Users may append their own
``Rule``.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardauth.schema import (
    ACCOUNT_ALREADY_INITIALIZED,
    ACCOUNT_NOT_INITIALIZED,
    CARD_NOT_ACTIVE,
    DEFAULT_INTERVAL_S,
    DEFAULT_MAX_TXNS,
    DOUBLED_TRANSACTION,
    HIGH_FREQUENCY_SMALL_INTERVAL,
    INSUFFICIENT_LIMIT,
)


class Rule(NamedTuple):
    code: str
    condition: Column


def _us(c: str) -> Column:
    return F.unix_micros(F.col(c))


def account_already_initialized() -> Rule:
    """An account record arrives for a key that already stores one."""
    return Rule(ACCOUNT_ALREADY_INITIALIZED, F.col("has_account") & F.col("prior_exists"))


def account_not_initialized() -> Rule:
    """A transaction arrives before any account record of its key."""
    return Rule(ACCOUNT_NOT_INITIALIZED, F.col("has_txn") & ~F.col("prior_exists"))


def card_not_active() -> Rule:
    """A transaction meets a stored account whose card is inactive."""
    return Rule(
        CARD_NOT_ACTIVE,
        F.col("has_txn") & F.col("prior_exists") & ~F.col("prior_active_card"),
    )


def insufficient_limit() -> Rule:
    """The amount exceeds the stored limit (an equal amount passes)."""
    return Rule(
        INSUFFICIENT_LIMIT,
        F.col("has_txn")
        & F.col("prior_exists")
        & (F.col("amount") > F.col("prior_available_limit")),
    )


def high_frequency_small_interval(
    interval_s: int = DEFAULT_INTERVAL_S, max_txns: int = DEFAULT_MAX_TXNS
) -> Rule:
    """The transaction would be the (max_txns + 1)-th or later of its window."""
    return Rule(
        HIGH_FREQUENCY_SMALL_INTERVAL,
        F.col("has_txn")
        & F.col("window_start").isNotNull()
        & (_us("time") < _us("window_start") + F.lit(int(interval_s) * 1_000_000))
        & (F.col("window_count") >= F.lit(int(max_txns))),
    )


def doubled_transaction(interval_s: int = DEFAULT_INTERVAL_S) -> Rule:
    """Equal to the previous transaction (ids, merchant, amount) and too soon after it."""
    same = (
        F.col("transaction_id").eqNullSafe(F.col("prev_transaction_id"))
        & F.col("txn_account_id").eqNullSafe(F.col("prev_txn_account_id"))
        & F.col("merchant").eqNullSafe(F.col("prev_merchant"))
        & F.col("amount").eqNullSafe(F.col("prev_amount"))
    )
    return Rule(
        DOUBLED_TRANSACTION,
        F.col("has_txn")
        & F.col("prev_exists")
        & (_us("time") < _us("prev_time") + F.lit(int(interval_s) * 1_000_000))
        & same,
    )


def default_rules(
    interval_s: int = DEFAULT_INTERVAL_S, max_txns: int = DEFAULT_MAX_TXNS
) -> list[Rule]:
    """The six built-in rules in verdict order."""
    return [
        account_already_initialized(),
        account_not_initialized(),
        card_not_active(),
        insufficient_limit(),
        high_frequency_small_interval(interval_s, max_txns),
        doubled_transaction(interval_s),
    ]


def violations(rules: Sequence[Rule]) -> Column:
    """The codes of the rules that fire, in rule order, without repeats."""
    fired = F.array(*[F.when(r.condition, F.lit(r.code)) for r in rules])
    return F.array_distinct(F.array_compact(fired))


def apply_rules(df: DataFrame, rules: Sequence[Rule], name: str = "violations") -> DataFrame:
    """Add the verdict column for ``rules``; every rule is evaluated on every row."""
    return df.withColumn(name, violations(rules))
