"""UTC date and time helpers, and parsers for the timestamp formats used by the source feeds.

Spark's cast accepts far more than the feeds allow: it treats both '2024' and '10:15' as timestamps. Each parser
therefore checks the format with a regex first, then relies on the cast to reject invalid dates.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

_YEAR = r"(?!0000)\d{4}"
_DATE = rf"{_YEAR}-\d\d-\d\d"
_US_DATE = rf"\d\d?/\d\d?/{_YEAR}"
_TIME = r"\d\d:\d\d:\d\d"
_FRACTION = r"(\.\d+)?"
_ZONE = r"(Z|[+-]\d\d:\d\d)"

_PARSE_DATE_SQL = (
    f"timestamp_seconds(unix_date(try_cast({{}} AS date)) * {SECONDS_PER_DAY}L)"
)
_PARSE_UTC_SQL = "try_cast({} || 'Z' AS timestamp)"
_PARSE_ZONED_SQL = "try_cast({} AS timestamp)"
_PARSE_US_FORMAT_SQL = (
    r"try_cast(regexp_replace({}, r'\A(\d+)/(\d+)/(\d+)', '$3-$1-$2') AS timestamp)"
)

# Accepted patterns for each input type, most common first, mapped to the SQL that parses them.
_PLAIN_FORMATS = {_DATE: _PARSE_DATE_SQL, f"{_DATE} {_TIME}": _PARSE_UTC_SQL}
_ISO_FORMATS = {
    f"{_DATE}[T ]{_TIME}{_FRACTION}{_ZONE}": _PARSE_ZONED_SQL,
    f"{_DATE}[T ]{_TIME}{_FRACTION}": _PARSE_UTC_SQL,
    _DATE: _PARSE_DATE_SQL,
}
_POS_FORMATS = {
    f"{_DATE}T{_TIME}{_ZONE}": _PARSE_ZONED_SQL,
    f"{_US_DATE}T{_TIME}{_ZONE}": _PARSE_US_FORMAT_SQL,
    **_PLAIN_FORMATS,
}


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(instant: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return month_start(utc_date(instant))


def utc_minute(instant: Column | str) -> Column:
    """Truncate a timestamp to the minute."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(instant) / 60) * 60)


def month_start(day: Column | str) -> Column:
    return F.trunc(day, "month")


def period_start(day: Column, period: str) -> Column:
    """Truncate a date to the start of its `period`, either "day" or "month"."""
    return day if period == "day" else month_start(day)


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def from_micros(micros: int) -> Column:
    """Convert epoch microseconds to a constant timestamp that supports Parquet predicate pushdown."""
    return F.expr(f"timestamp_micros({micros:d})")


def is_since_24h_before(instant: str, as_of: datetime | None) -> Column:
    """Return whether a timestamp is at or after `as_of` minus 24 hours."""
    return F.col(instant) >= F.lit(as_of and as_of - timedelta(hours=24))


def cell_instant(column: str) -> Column:
    """Read a CSV cell such as `2024-07-05` or `2024-07-05 11:34:33` as UTC, whatever spaces stand around it."""
    return _read(f"trim({column})", _PLAIN_FORMATS)


def iso_instant(column: str) -> Column:
    """Parse an ISO 8601 string, assuming UTC if it has no offset. Other input returns null."""
    return _read(column, _ISO_FORMATS)


def till_instant(column: str) -> Column:
    """Read the time of a streamed order: `2024-07-05T11:34:33Z`, `7/5/2024T17:04:33+05:30` or as in a cell."""
    return _read(column, _POS_FORMATS)


def _read(expr: str, formats: Mapping[str, str]) -> Column:
    cases = (
        rf"WHEN {expr} RLIKE r'\A{pattern}\z' THEN {sql.format(expr)}"
        for pattern, sql in formats.items()
    )
    return F.expr(f"CASE {' '.join(cases)} END")
