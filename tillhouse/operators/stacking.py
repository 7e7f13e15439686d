"""Union DataFrames that share a schema."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_with_label(label: str, dfs_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, adding the name of each row's source as a first column called `label`."""
    return reduce(
        DataFrame.unionByName,
        (df.select(F.lit(name).alias(label), "*") for name, df in dfs_by_name.items()),
    )
