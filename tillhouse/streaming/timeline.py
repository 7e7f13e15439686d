"""Time-partitioned stream history, so that a batch can look up stored rows near its own timestamps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import utc_date
from tillhouse.sources.tables import MergedTable, partition_label

_HOUR_COLUMN = "_hour"
_NULL_HOUR = -(2**31)


class TimePartitionedTable:
    """An append-only table, partitioned by the UTC date of `timestamp_col` and sorted by its hour.

    Rows with a null timestamp share a dedicated partition and a sentinel hour.
    """

    def __init__(self, spark: SparkSession, path: object, timestamp_col: str) -> None:
        self.table = MergedTable(
            spark, path, utc_date(timestamp_col), sort_by=_HOUR_COLUMN
        )
        self._hour = _hour(F.col(timestamp_col))

    def create(self, like: DataFrame) -> None:
        """Create the table if it does not exist."""
        if not self.table.exists():
            self.table.create(like.withColumn(_HOUR_COLUMN, self._hour).schema)

    def append(self, df: DataFrame, batch_id: int) -> None:
        self.table.merge(df.withColumn(_HOUR_COLUMN, self._hour), batch_id)

    def read(self) -> DataFrame:
        return self.table.read().drop(_HOUR_COLUMN)

    def around(self, df: DataFrame, *timestamp_cols: Column) -> DataFrame:
        """Return stored rows in the same hours as `timestamp_cols` in `df`. Other dates are pruned before listing."""
        timestamp = F.col("at")
        timestamps_df = df.select(F.explode(F.array(*timestamp_cols)).alias("at"))
        day_hours = (
            timestamps_df.select(partition_label(utc_date(timestamp)), _hour(timestamp))
            .distinct()
            .collect()
        )
        hours = ", ".join(str(hour) for _, hour in day_hours) or "NULL"
        return (
            self.table.read({day for day, _ in day_hours})
            .filter(f"{_HOUR_COLUMN} IN ({hours})")
            .drop(_HOUR_COLUMN)
        )


def _hour(timestamp_col: Column) -> Column:
    return F.coalesce(F.floor(F.unix_seconds(timestamp_col) / 3600), F.lit(_NULL_HOUR))
