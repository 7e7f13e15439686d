"""Integer parsing, plus the sum, percentage and rounding helpers shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_GUARD_DIGITS = 7


def whole_number(column: str, sql_type: str = "int") -> Column:
    """Parse an optionally signed integer, ignoring surrounding spaces. Return null on invalid input or overflow."""
    # Fast path: most values are one digit. The cast validates a single character and is far cheaper than the regex.
    should_cast = rf"octet_length({column}) = 1 OR {column} RLIKE r'\A *[+-]?\d+ *\z'"
    return F.expr(f"CASE WHEN {should_cast} THEN try_cast({column} AS {sql_type}) END")


def rounded(value: Column | str, places: int = 2) -> Column:
    """Round half away from zero, even when floating-point error leaves a value just short of the midpoint.

    The mean of 0.0001 and 0.0002 is computed as 0.00015000000000000001 or 0.00014999999999999999 depending on
    row order. Rounding to a higher precision first removes the error, so both round to 0.0002.
    """
    return F.round(F.round(value, places + _GUARD_DIGITS), places)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if the denominator is 0."""
    return F.try_divide(numerator * 100.0, denominator)


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))
