"""Conventions shared by all operators on document tables, which have an integer `doc_id` and a `text` column.

- Null text is treated as an empty string.
- Other columns are passed through unchanged, regardless of their names or null values. A column with the same name as
  a result column (case-insensitive) is replaced by it.
- Rows with the same id and text are one document, and each gets that document's result. Rows with the same id but
  different text are different documents.
- "First" means the smallest id. Null ids sort last, and ties are broken by a hash of the text.
- An empty table yields an empty result with the usual schema.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from functools import wraps
from typing import Concatenate, ParamSpec, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources.files import StoragePath
from tillhouse.sources.scratch import keeps_only_result
from tillhouse.sources.spreading import rebalance_scan

P = ParamSpec("P")
T = TypeVar("T")

# Composite key that identifies a document within the operators. Both columns are non-null and sort as described above.
KEY = ["doc", "variant"]

_MAX_DOC_ID = 2**63 - 1
_SIGN_BIT = -(2**31)

_JOB_SETTINGS = {
    # Delete each step's shuffle files as soon as it is materialised, instead of at the next garbage collection, so that
    # executors only need disk space for the largest step rather than for all steps combined.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Otherwise the first `lower` call on each executor spends many seconds building ICU's case mapping tables.
    "spark.sql.icu.caseMappings.enabled": "false",
}


def read_table(spark: SparkSession, directory: object, name: str) -> DataFrame:
    """Read all rows from the file or directory `<name>.parquet`."""
    path = StoragePath(spark, directory) / f"{name}.parquet"
    return rebalance_scan(spark.read.parquet(path.as_pattern()), path, stretch=1)


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Pack the input columns into a `row` struct, and add the `KEY` columns and a non-null `text`."""
    doc_id = F.col("doc_id").cast("long")
    text = text_of("text")
    text_hash = F.hash(text)
    variant = F.when(doc_id.isNull(), text_hash.bitwiseAND(~_SIGN_BIT)).otherwise(
        text_hash.bitwiseOR(_SIGN_BIT)
    )
    return pack_columns(
        docs, doc=F.coalesce(doc_id, F.lit(_MAX_DOC_ID)), variant=variant, text=text
    )


def doc_id_from_key(key: Column | None = None) -> Column:
    """Recover the `doc_id` from a `KEY` struct, defaulting to the current row's `KEY` columns."""
    key = F.struct(*KEY) if key is None else key
    return F.when(key["variant"] < 0, key["doc"]).alias("doc_id")


def text_of(column_name: str) -> Column:
    return F.coalesce(F.col(column_name).cast("string"), F.lit(""))


def pack_columns(rows: DataFrame, **working_columns: Column) -> DataFrame:
    """Pack the input columns into a `row` struct to avoid name collisions, and add the working columns."""
    return rows.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in working_columns.items()),
    )


def unpack_columns(rows: DataFrame, **result_columns: Column) -> DataFrame:
    """Restore the input columns from `row` and append the results. A result replaces a same-named column in place."""
    input_names = rows.schema["row"].dataType.names
    restored_columns = [
        result_columns.pop(name.lower(), F.col("row")[name]).alias(name)
        for name in input_names
    ]
    return rows.select(
        *restored_columns,
        *(column.alias(name) for name, column in result_columns.items()),
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring the previous values on exit."""
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.callback(spark.conf.set, name, spark.conf.get(name))
            spark.conf.set(name, value)
        yield


def corpus_job(
    job: Callable[Concatenate[DataFrame, P], T],
) -> Callable[Concatenate[DataFrame, P], T]:
    """Decorate a multi-step job to run eagerly and keep only its final result on shared storage."""

    @wraps(job)
    def wrapper(rows: DataFrame, *args: P.args, **kwargs: P.kwargs) -> T:
        with session_settings(rows.sparkSession, _JOB_SETTINGS):
            return keeps_only_result(job)(rows, *args, **kwargs)

    return wrapper
