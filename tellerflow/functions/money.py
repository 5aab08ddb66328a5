"""Monetary expressions. Amounts use decimal types from parsing through to reporting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tellerflow.schemas import MONEY, MONEY_TOTAL


def to_money(column: str) -> Column:
    """Cast a double to ``MONEY``, rounding its decimal form half away from zero. Null if NaN, infinite or too large."""
    return F.col(column).try_cast(MONEY)


def sum_money(amount: Column | str) -> Column:
    """Sum amounts exactly, returning zero instead of null when there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL)
