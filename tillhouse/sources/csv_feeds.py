"""CSV files delivered to a landing folder, read as streams so that each file is ingested once."""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.sources import schemas
from tillhouse.sources.files import (
    FILE_STREAM_OPTIONS,
    StoragePath,
    decode_uri,
    new_files,
)
from tillhouse.sources.literal import empty_like
from tillhouse.sources.tables import BatchedStream, LogTable

# Corrupt record column: the raw text of a record whose field count differs from the header's, otherwise null.
MALFORMED_COLUMN = "malformed_line"

_HEADER_READ_THREADS = 16


@dataclass(frozen=True)
class CsvFeed:
    """A folder of UTF-8 CSV files with headers. All columns are loaded as strings and cast during cleansing.

    Multiline CSV files are not splittable, so each is read by one task. Disable `line_breaks` for a feed with no
    multiline values to read its large files in parallel.
    """

    name: str
    folder: str
    columns: Sequence[str] = ()
    line_breaks: bool = True

    @property
    def dialect(self) -> dict[str, object]:
        return {
            "header": True,
            "escape": '"',
            "multiLine": self.line_breaks,
            "columnNameOfCorruptRecord": MALFORMED_COLUMN,
        }


def standard_feeds(landing: object) -> list[CsvFeed]:
    """Return the five point-of-sale feeds, each located at `<landing>/<name>`."""
    return [
        CsvFeed(name, f"{landing}/{name}", columns)
        for name, columns in schemas.CSV_COLUMNS.items()
    ]


def read_csv_stream(spark: SparkSession, feed: CsvFeed) -> DataFrame:
    """Stream a feed's records with source metadata. The stream fails if a header doesn't match the declared schema.

    Failing avoids loading values into the wrong columns. Use `read_evolving_feed` for schemas that change.
    """
    reader = spark.readStream.schema(_text_schema(feed.columns)).options(
        **feed.dialect, **FILE_STREAM_OPTIONS
    )
    return _with_source_metadata(reader.option("enforceSchema", False).csv(feed.folder))


def read_evolving_feed(spark: SparkSession, feed: CsvFeed) -> BatchedStream:
    """Stream a feed with schema evolution: its files may add, drop or reorder columns.

    The stream contains only the paths of new files, a bounded number per micro-batch. Files with the same header are
    read together, so values map to the columns in their own file's header. Declared columns are always present. A file
    with none of them either has no header or belongs to another feed, and fails the stream.
    """

    def read_files(header: Sequence[str], paths: list[str]) -> DataFrame:
        if feed.columns and {*map(str.lower, header)}.isdisjoint(
            map(str.lower, feed.columns)
        ):
            raise ValueError(
                f"{paths[0]} has none of the columns of the feed {feed.name}"
            )
        return _with_source_metadata(
            spark.read.schema(_text_schema(header)).options(**feed.dialect).csv(paths)
        )

    def read_batch(files_df: DataFrame) -> DataFrame:
        paths_by_header = _group_by_header(
            [StoragePath(spark, row.path) for row in files_df.collect()]
        )
        dfs = (read_files(header, paths) for header, paths in paths_by_header.items())
        return reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True),
            dfs,
            empty_like(read_files(feed.columns, [])),
        )

    return BatchedStream(new_files(spark, feed.folder), read_batch)


def load_evolving_feed(
    feed: CsvFeed, table: LogTable, every: str | None = None
) -> StreamingQuery:
    """Start appending the output of `read_evolving_feed`. New columns are added without rewriting existing rows."""
    return table.append_stream(read_evolving_feed(table.spark, feed), every)


def _group_by_header(files: Sequence[StoragePath]) -> dict[tuple[str, ...], list[str]]:
    paths_by_header = defaultdict(list)
    with ThreadPoolExecutor(_HEADER_READ_THREADS) as pool:
        for file, header in zip(files, pool.map(_read_header, files)):
            if header:
                paths_by_header[header].append(file.as_pattern())
    return paths_by_header


def _read_header(file: StoragePath) -> tuple[str, ...]:
    with file.lines() as lines:
        first_line = next(lines, "").removeprefix("\ufeff")
        return tuple(next(filter(None, csv.reader(chain([first_line], lines))), ()))


def _text_schema(columns: Sequence[str]) -> str:
    return schemas.to_ddl(schemas.text_fields(*columns, MALFORMED_COLUMN))


def _with_source_metadata(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        decode_uri("_metadata.file_name").alias("source_file_name"),
        F.current_timestamp().alias("ingested_at"),
        decode_uri("_metadata.file_path").alias("source_file_path"),
    )
