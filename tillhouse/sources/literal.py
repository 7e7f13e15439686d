"""Small DataFrames built on the driver, such as a job's own log records."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources.schemas import Fields, to_ddl


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], fields: Fields
) -> DataFrame:
    """Create a single-partition DataFrame. Using Arrow embeds the rows in the plan, so no Python worker has to start."""
    schema = StructType.fromDDL(to_ddl(fields))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(fields, row, strict=True)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(arrow_table, schema).coalesce(1)


def empty_like(df: DataFrame) -> DataFrame:
    """Return an empty batch DataFrame with the schema of `df`, which may be batch or streaming."""
    return df.sparkSession.createDataFrame([], df.schema).limit(0)
