"""Helpers to get the latest row per key and the maximum timestamp of a table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row that sorts highest by `order`. Nulls sort lowest.

    Uses an aggregate rather than a window, so partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in keys and name not in order]
    latest = df.groupBy(*keys).agg(F.max(F.struct(*order, *other_cols)).alias("_row"))
    return latest.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )


def max_timestamp(df: DataFrame, column: str) -> datetime | None:
    """Return the maximum of a timestamp column. Used as a filter literal, it is pushed down to the Parquet scan."""
    micros = df.agg(F.unix_micros(F.max(column))).first()[0]
    return None if micros is None else _EPOCH + timedelta(microseconds=micros)
