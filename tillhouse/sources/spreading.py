"""Repartitioning of Parquet scans with low parallelism, such as tables with only one or two row groups."""

from __future__ import annotations

import math
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.files import StoragePath

# Spark's default minimum split size is 4 MiB. Below 512 KiB, a shuffle costs more than it saves.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_MIN_REPARTITION_BYTES = 512 * 1024


def rebalance_scan(df: DataFrame, path: StoragePath, stretch: int = 1024) -> DataFrame:
    """Repartition a scan of `path` across all cores if its input splits would leave over half of them idle.

    Chunks of `stretch` consecutive rows stay together, because they compress well and often share grouping keys.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if not _has_few_splits(path, math.ceil(parallelism / 2)):
        return df
    return _repartition_in_chunks(df, parallelism, stretch)


def rebalance_filtered_scan(df: DataFrame, stretch: int = 1024) -> DataFrame:
    """Like `rebalance_scan`, for a scan whose filter may have skewed its partitions. Runs a count to detect skew."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    partition_counts_df = df.select().groupBy(F.spark_partition_id()).count()
    largest, total = partition_counts_df.agg(F.max("count"), F.sum("count")).first()
    return (
        _repartition_in_chunks(df, parallelism, stretch)
        if total and largest > 2 * max(total / parallelism, stretch)
        else df
    )


def _repartition_in_chunks(
    df: DataFrame, num_partitions: int, stretch: int
) -> DataFrame:
    chunk_id = F.expr(f"_metadata.row_index DIV {stretch}") + F.hash(
        "_metadata.file_name"
    )
    return df.repartitionById(
        num_partitions, F.pmod(chunk_id, F.lit(num_partitions)).cast("int")
    )


def _has_few_splits(path: StoragePath, min_splits: int) -> bool:
    """Return whether `path` has too few splits and is large enough to shuffle. A row group is never split across tasks."""
    file_sizes = dict(islice(path.files(), min_splits))
    if (
        len(file_sizes) == min_splits
        or sum(file_sizes.values()) < _MIN_REPARTITION_BYTES
    ):
        return False
    split_counts = (
        min(file.row_groups(), math.ceil(size / _MIN_SPLIT_BYTES))
        for file, size in file_sizes.items()
    )
    return sum(split_counts) < min_splits
