"""Column expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.model import UNKNOWN_ADDRESS


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Exact totals divided as doubles; null when the denominator is 0 or null."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(num.cast("double"), den.cast("double"))


def sum_or_zero(column: Column | str) -> Column:
    """Sum of the non-null values, 0 when there are none."""
    col = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.sum(col), F.lit(0).cast("bigint"))


def known_address(column: str = "addr_id") -> Column:
    """True for an address that can link: neither null nor the unknown address."""
    return F.col(column).isNotNull() & (F.col(column) != F.lit(UNKNOWN_ADDRESS))


def digit_bucket(balance: Column | str) -> Column:
    """-1 for a negative balance, 0 for zero, else its number of decimal digits."""
    col = F.col(balance) if isinstance(balance, str) else balance
    return (
        F.when(col < 0, F.lit(-1))
        .when(col == 0, F.lit(0))
        .otherwise(F.length(col.cast("string")))
        .cast("int")
    )


def utc_date(timestamp: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    col = F.col(timestamp) if isinstance(timestamp, str) else timestamp
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))
