"""Size shuffles by row count, so the amount each task sorts or aggregates stays bounded as the data grows.

Spark sizes tasks by compressed bytes, but a POS line takes 6 bytes in Parquet and about 200 in a hash table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

ROWS_PER_TASK_KEY = "spark.tillhouse.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 400_000


def estimate_task_count(df: DataFrame) -> int:
    """Return the task count for `spark.tillhouse.rowsPerTask` rows per task, at least one per core. Triggers a count."""
    spark = df.sparkSession
    rows_per_task = int(spark.conf.get(ROWS_PER_TASK_KEY, str(DEFAULT_ROWS_PER_TASK)))
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(df.count() / rows_per_task)
    )
