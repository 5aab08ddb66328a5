"""String expressions. String comparisons are exact unless a job normalizes with ``location_key``."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_non_empty(column: str) -> Column:
    """Match strings that are neither null nor empty."""
    return F.col(column) != ""


def null_if_empty(column: str) -> Column:
    """Replace empty strings with null."""
    return F.when(is_non_empty(column), F.col(column))


def location_key(column: str) -> Column:
    """Normalize an address by trimming spaces and uppercasing ASCII letters. Other characters are unchanged.

    ``upper`` would also convert letters such as ß and é, so it is only used as the fast path for ASCII.
    """
    trimmed = F.trim(column)
    is_ascii = F.octet_length(column) == F.length(column)
    return F.when(is_ascii, F.upper(trimmed)).otherwise(
        F.translate(trimmed, string.ascii_lowercase, string.ascii_uppercase)
    )
