"""Add a group-level aggregate to every row, using salting to avoid shuffling a whole group into one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SALT_BUCKETS = 1024


def with_group_minimum(
    df: DataFrame, keys: Sequence[str], member_col: str, output_col: str
) -> DataFrame:
    """Add the minimum `member_col` value in each row's group."""
    return _with_group_aggregate(
        df, keys, member_col, output_col, F.min(member_col), F.min
    )


def with_group_size(
    df: DataFrame, keys: Sequence[str], member_col: str, output_col: str
) -> DataFrame:
    """Add the number of rows in each row's group."""
    return _with_group_aggregate(df, keys, member_col, output_col, F.count("*"), F.sum)


def _with_group_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    member_col: str,
    output_col: str,
    partial_agg: Column,
    combine: Callable[[str], Column],
) -> DataFrame:
    """Salt each group by a hash of `member_col`, then combine only the partial aggregates in a window."""
    salted_df = df.withColumn(
        "_share", F.pmod(F.xxhash64(member_col), F.lit(_SALT_BUCKETS))
    )
    partials_df = salted_df.groupBy(*keys, "_share").agg(partial_agg.alias(output_col))
    aggregates_df = partials_df.withColumn(
        output_col, combine(output_col).over(Window.partitionBy(*keys))
    )
    return salted_df.join(aggregates_df, [*keys, "_share"]).select(
        *df.columns, output_col
    )
