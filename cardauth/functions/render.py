"""The text form of a verdict, for text sinks and human review.

A verdict reads::

    ValidationResult(account=Account(accountId=K, activeCard=B, availableLimit=N), violations=[C1, C2])

or, when no account is shown, ``ValidationResult(account=null, violations=[...])``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def render_line(account: Column, violations: Column) -> Column:
    """Render a result record (account struct or null, list of codes) as one line."""
    codes = F.concat(F.lit("violations=["), F.array_join(violations, ", "), F.lit("])"))
    shown = F.concat(
        F.lit("account=Account(accountId="),
        account["account_id"],
        F.lit(", activeCard="),
        F.when(account["active_card"], F.lit("true")).otherwise(F.lit("false")),
        F.lit(", availableLimit="),
        account["available_limit"].cast("string"),
        F.lit(")"),
    )
    return F.concat(
        F.lit("ValidationResult("),
        F.when(account.isNull(), F.lit("account=null")).otherwise(shown),
        F.lit(", "),
        codes,
    )
