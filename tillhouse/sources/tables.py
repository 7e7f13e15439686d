"""Parquet tables with atomic append, replace and merge, so that readers never see a partial write.

Plain Parquet has no transactions, so every write goes to a new folder and is committed by a single rename. This needs
the same storage guarantees as streaming checkpoints. Nothing is overwritten in place: a job may read the table that
it is replacing, and a failed write leaves the table unchanged.
"""

from __future__ import annotations

import json
import uuid
from abc import ABC, abstractmethod
from collections import defaultdict, deque
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.sources.files import FILE_STREAM_OPTIONS, StoragePath
from tillhouse.sources.literal import empty_like
from tillhouse.sources.scratch import temporary_steps

BATCH_COLUMN = "batch"
PARTITION_COLUMN = "part"

ProgressMarker = int | list[int]
Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class BatchedStream:
    """A stream paired with a per-batch transform, for processing that must inspect each micro-batch first."""

    stream: DataFrame
    rows_of: Transform


class Table(ABC):
    """A table stored in a folder. Its streaming checkpoint is kept inside, so data and checkpoint stay together."""

    def __init__(self, spark: SparkSession, path: object) -> None:
        self.spark = spark
        self.folder = StoragePath(spark, path)

    @abstractmethod
    def exists(self) -> bool:
        """Whether the table has been written, if only without rows."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all committed rows. Raises `FileNotFoundError` if the table doesn't exist."""

    def feed(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], object],
        every: str | None = None,
    ) -> StreamingQuery:
        """Start calling `process_batch` with each micro-batch and its id. The last batch may be replayed on restart.

        The query processes available data and stops, unless `every` sets a trigger interval such as "30 seconds".
        """
        return (
            self._stream_writer(stream, every)
            .foreachBatch(temporary_steps()(process_batch))
            .start()
        )

    def _stream_writer(self, stream: DataFrame, every: str | None) -> DataStreamWriter:
        writer = stream.writeStream.option(
            "checkpointLocation", str(self.folder / "_checkpoint")
        )
        return (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )

    def _write_new_folder(
        self, prefix: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        name = f"{prefix}-{uuid.uuid4().hex}"
        try:
            self._write(rows, str(self.folder / name), partition_by)
        except BaseException:
            (self.folder / name).remove()
            raise
        return name

    def _write(self, rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
        rows.write.partitionBy(*partition_by).parquet(path)

    def _missing(self) -> FileNotFoundError:
        return FileNotFoundError(f"no table has been written at {self.folder}")


class EvolvingTable(Table):
    """An append-only table with schema evolution. A newly added column is null in existing rows."""

    @property
    def schema(self) -> StructType | None:
        revisions = (self.folder / "_schema").names()
        if not revisions:
            return None
        return StructType.fromJson(
            json.loads((self.folder / "_schema" / revisions[-1]).read_text())
        )

    def exists(self) -> bool:
        return bool((self.folder / "_schema").names())

    def declare(self, schema: StructType) -> None:
        """Create the table if it is missing, and add any new columns to its schema."""
        existing = {column.name.lower(): column for column in self.schema or ()}
        for column in schema:
            stored_column = existing.get(column.name.lower(), column)
            if stored_column.dataType.simpleString() != column.dataType.simpleString():
                raise TypeError(
                    f"{self.folder} holds {stored_column.simpleString()}, not {column.simpleString()}"
                )
        if new_columns := [
            StructField(col.name, col.dataType)
            for col in schema
            if col.name.lower() not in existing
        ]:
            merged_schema = StructType([*existing.values(), *new_columns])
            (self.folder / "_schema" / f"{len(merged_schema):05}.json").write_text(
                merged_schema.json()
            )

    def read_stream(self) -> DataFrame:
        """Read the table as a stream, starting from the beginning."""
        return (
            self.spark.readStream.schema(self._declared_schema())
            .options(**FILE_STREAM_OPTIONS)
            .parquet(str(self.folder))
        )

    def _declared_schema(self) -> StructType:
        if (schema := self.schema) is None:
            raise self._missing()
        return schema


class StreamTable(EvolvingTable):
    """An append-only table written by Spark's exactly-once file sink and readable by downstream streams."""

    def append_stream(
        self, stream: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start appending. The query processes available data and stops, unless `every` sets a trigger interval."""
        self.declare(stream.schema)
        return (
            self._stream_writer(stream, every).format("parquet").start(str(self.folder))
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(self._declared_schema()).parquet(str(self.folder))


class LogTable(EvolvingTable):
    """An append-only table that supports concurrent writers. Each append is one `batch=<label>` folder."""

    def __init__(
        self, spark: SparkSession, path: object, partition_by: Sequence[str] = ()
    ) -> None:
        super().__init__(spark, path)
        self.partition_by = partition_by

    def append(self, rows: DataFrame, label: object | None = None) -> None:
        """Append `rows` atomically. Appends are idempotent per label, which makes retries safe."""
        target = (
            self.folder
            / f"{BATCH_COLUMN}={uuid.uuid4().hex if label is None else label}"
        )
        if not target.exists():
            self.declare(rows.schema)
            (
                self.folder / self._write_new_folder("_staged", rows, self.partition_by)
            ).rename(target)

    def append_stream(
        self, source: DataFrame | BatchedStream, every: str | None = None
    ) -> StreamingQuery:
        """Start appending micro-batches, labelled by id. Stops once caught up, unless `every` sets a trigger interval."""
        batches = (
            source
            if isinstance(source, BatchedStream)
            else BatchedStream(source, lambda df: df)
        )

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not self.holds(batch_id):
                self.append(batches.rows_of(batch_df), batch_id)

        self.declare(batches.rows_of(empty_like(batches.stream)).schema)
        return self.feed(batches.stream, append_batch, every)

    def adopt(self, staged_folder: StoragePath, label: object) -> None:
        """Append a folder of fully written Parquet files by moving it in. No-op if it was moved or never existed."""
        if staged_folder.exists():
            staged_folder.rename(self.folder / f"{BATCH_COLUMN}={label}")

    def holds(self, label: object) -> bool:
        """Return whether an append with this label has been committed."""
        return (self.folder / f"{BATCH_COLUMN}={label}").exists()

    def labels(self) -> list[str]:
        return [name.removeprefix(f"{BATCH_COLUMN}=") for name in self.folder.names()]

    def read(self, label: object | None = None) -> DataFrame:
        """Read all rows, or only those appended under `label`."""
        return self._read(
            self.folder if label is None else self.folder / f"{BATCH_COLUMN}={label}"
        ).drop(BATCH_COLUMN)

    def read_labelled(self) -> DataFrame:
        """Read all rows, with the label of their append in an extra string column, `batch`."""
        return self._read(self.folder)

    def _read(self, folder: StoragePath) -> DataFrame:
        schema = self._declared_schema().add(BATCH_COLUMN, StringType())
        reader = self.spark.read.schema(schema).option("basePath", str(self.folder))
        return reader.parquet(folder.as_pattern()).to(schema)


@dataclass(frozen=True)
class _Version:
    """The manifest of one table version: its data folders, oldest first, each mapped to the version that added it."""

    number: int = 0
    mark: ProgressMarker | None = None
    schema: dict | None = None
    folders: dict[str, int] = field(default_factory=dict)


class VersionedTable(Table):
    """A table whose latest manifest in `_versions` lists its data folders, so that data is never moved.

    A write may include a progress marker, `mark`, identifying the input it covers, such as a batch id. It is committed
    atomically with the data, so a restarted writer can tell whether its last write succeeded. Concurrency is
    optimistic: if two writers start from the same version, the second to commit fails.
    """

    # A replaced folder is retained for this many further commits, for readers that are still using it.
    GRACE_VERSIONS = 3

    def __init__(
        self, spark: SparkSession, path: object, sort_by: str | None = None
    ) -> None:
        super().__init__(spark, path)
        self.sort_by = sort_by
        self._own: set[str] = set()
        self._own_replaced: deque[set[str]] = deque()

    def exists(self) -> bool:
        return bool((self.folder / "_versions").names())

    @property
    def mark(self) -> ProgressMarker | None:
        return self._newest().mark

    def has_reached(self, mark: ProgressMarker) -> bool:
        """Return whether a write with this progress marker, or a later one, has been committed."""
        committed_mark = self.mark
        return committed_mark is not None and committed_mark >= mark

    def read(self) -> DataFrame:
        return self._read(*self._contents())

    def current_folders(self) -> list[str]:
        """Return the data folders of the current version."""
        return [str(self.folder / name) for name in self._newest().folders]

    def unused_folders(self) -> list[str]:
        """Return the unreferenced data folders, which an operator can delete while no job is running."""
        referenced = {name.partition("/")[0] for name in self._newest().folders}
        return [
            str(self.folder / name)
            for name in self.folder.names()
            if name not in referenced
        ]

    def _newest(self) -> _Version:
        names = (self.folder / "_versions").names()
        return (
            _Version(**json.loads((self.folder / "_versions" / names[-1]).read_text()))
            if names
            else _Version()
        )

    def _contents(self) -> tuple[StructType, list[str]]:
        version = self._newest()
        if version.schema is None:
            raise self._missing()
        return StructType.fromJson(version.schema), list(version.folders)

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("parquet")

    def _read(self, schema: StructType, folders: Iterable[str]) -> DataFrame:
        return (
            self._reader()
            .schema(schema)
            .load([(self.folder / name).as_pattern() for name in folders])
        )

    def _publish(
        self,
        previous: _Version,
        schema: StructType,
        mark: ProgressMarker | None,
        folders: Sequence[str],
    ) -> None:
        version_number = previous.number + 1
        folder_versions = {
            name: previous.folders.get(name, version_number) for name in folders
        }
        version = _Version(version_number, mark, schema.jsonValue(), folder_versions)
        manifest_path = f"_versions/{version_number:010}.json"
        (self.folder / manifest_path).write_text(json.dumps(asdict(version)))
        self._expire_own(still_used=set(folders))
        self._own.add(manifest_path)

    def _expire_own(self, still_used: set[str]) -> None:
        """Delete this instance's superseded writes after the grace period. Files from earlier runs are never deleted."""
        self._own_replaced.append(self._own - still_used)
        self._own &= still_used
        if len(self._own_replaced) > self.GRACE_VERSIONS:
            for name in self._own_replaced.popleft():
                (self.folder / name).remove()


class SnapshotTable(VersionedTable):
    """A table that is fully replaced on each write. With `sort_by`, filters on that column skip most Parquet pages."""

    def replace(self, rows: DataFrame, mark: ProgressMarker | None = None) -> DataFrame:
        """Replace the table's contents with `rows`, and return the new snapshot."""
        previous = self._newest()
        new_folder = self._write_new_folder(
            "rows", rows.sortWithinPartitions(self.sort_by) if self.sort_by else rows
        )
        self._own.add(new_folder)
        self._publish(previous, rows.schema, mark, [new_folder])
        return self._read(rows.schema, [new_folder])


class CsvExport(SnapshotTable):
    """A single CSV file with a header, for consumers outside Spark. Only the final write runs in a single task."""

    _DIALECT = {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }

    def _write(self, rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
        rows.repartition(1).write.options(**self._DIALECT).csv(path)

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("csv").options(
            multiLine=True, mode="FAILFAST", **self._DIALECT
        )


class MergedTable(VersionedTable):
    """A partitioned merge-on-read table, where merge cost scales with the size of the changes rather than the table.

    The partition expression `part`, such as a day, must be determined by the row key and stay fixed for the life of
    the table. `combine` reduces the union of existing and changed rows to one row per key, with the same columns.

    A merge adds a delta folder to each affected partition, and readers combine them. Existing data is compacted only
    once an equal amount of newer data has accumulated, or its partition is inactive. As a result, active partitions
    have few folders, old ones have one, and each row is rewritten a logarithmic number of times.
    """

    QUIET_VERSIONS = 100

    def __init__(
        self,
        spark: SparkSession,
        path: object,
        part: Column,
        combine: Transform = lambda rows: rows,
        sort_by: str | None = None,
    ) -> None:
        super().__init__(spark, path, sort_by)
        self.part = partition_label(part)
        self.combine = combine

    def create(self, schema: StructType) -> None:
        """Create an empty table, so that it can be read before the first merge."""
        self._publish(_Version(), schema, None, [])

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read all rows, or only the given partitions without scanning the others."""
        schema, folders = self._contents()
        groups = [
            group
            for part, group in _group_by_partition(folders).items()
            if partitions is None or part in partitions
        ]
        compacted_df = self._read(
            schema, [group[0] for group in groups if len(group) == 1]
        )
        uncompacted = [name for group in groups if len(group) > 1 for name in group]
        return (
            compacted_df.unionByName(self.combine(self._read(schema, uncompacted)))
            if uncompacted
            else compacted_df
        )

    def merge(
        self,
        changes_df: DataFrame,
        mark: ProgressMarker,
        replacing: Collection[str] = (),
    ) -> None:
        """Merge `changes_df`, which must have one row per key. Partitions in `replacing` are overwritten."""
        previous = self._newest()
        retained = [
            name
            for part, group in _group_by_partition(previous.folders).items()
            if part not in replacing
            for name in group
        ]
        folders = retained + self._write_parts(changes_df)
        if to_compact := {
            name
            for group in _group_by_partition(folders).values()
            if len(group) > 1
            for name in self._due(group, previous)
        }:
            compacted = self._write_parts(
                self.combine(self._read(changes_df.schema, to_compact))
            )
            folders = [name for name in folders if name not in to_compact] + compacted
        self._publish(previous, changes_df.schema, mark, folders)

    def _due(self, folders: list[str], previous: _Version) -> list[str]:
        """Return the folders of one partition that are due for compaction."""
        if folders[-1] in previous.folders:
            return (
                folders
                if previous.number - previous.folders[folders[-1]]
                >= self.QUIET_VERSIONS
                else []
            )
        sizes = [(self.folder / name).size() for name in folders]
        return next(
            (
                folders[i:]
                for i, size in enumerate(sizes)
                if size <= sum(sizes[i + 1 :])
            ),
            [],
        )

    def _write_parts(self, rows: DataFrame) -> list[str]:
        rows = rows.withColumn(PARTITION_COLUMN, self.part)
        if self.sort_by:
            # Rebalance so that small partitions produce few files and skewed ones are split across many tasks.
            rows = rows.hint("rebalance", PARTITION_COLUMN).sortWithinPartitions(
                PARTITION_COLUMN, self.sort_by
            )
        folder = self._write_new_folder("rows", rows, [PARTITION_COLUMN])
        partition_folders = [
            f"{folder}/{name}" for name in (self.folder / folder).names()
        ]
        self._own.update(partition_folders)
        return partition_folders


def partition_label(part: Column) -> Column:
    """Convert a partition value, such as a day, month or bucket, to a string label. Null becomes "none"."""
    return F.coalesce(part.cast("string"), F.lit("none"))


def _group_by_partition(folders: Iterable[str]) -> dict[str, list[str]]:
    folders_by_partition = defaultdict(list)
    for name in folders:
        folders_by_partition[name.partition(f"/{PARTITION_COLUMN}=")[2]].append(name)
    return folders_by_partition
