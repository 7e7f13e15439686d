"""Path utilities for any file system Spark is configured for: HDFS, cloud storage or local disk."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_STREAM_OPTIONS = {
    # By default a stream silently skips a new file that is a week older than the latest one. Files can arrive later.
    "maxFileAge": "36500d",
    # Commit a backlog in micro-batches, so an interrupted initial load loses only the current batch.
    "maxFilesPerTrigger": 10_000,
    # Otherwise Spark rereads every file in a batch once for each path that contains a bracket, brace or asterisk.
    "recursiveFileLookup": True,
}

_HIDDEN_PREFIXES = ("_", ".")


class StoragePath:
    """A minimal wrapper around Hadoop's `FileSystem` for working with folders and small files."""

    def __init__(self, spark: SparkSession, path: object) -> None:
        self.spark = spark
        self._text = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, child: str) -> StoragePath:
        return StoragePath(self.spark, f"{self._text}/{child}")

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _path(self):
        return self._java("org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def as_pattern(self) -> str:
        """Return the path with glob characters escaped, so that Spark readers match it literally."""
        return "".join(
            f"\\{char}" if char in "\\[]{}*?" else char for char in self._text
        )

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those Spark treats as hidden. Empty if the folder is missing."""
        statuses = self._system.listStatus(self._path) if self.exists() else []
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))

    def files(self) -> Iterator[tuple[StoragePath, int]]:
        """Yield (path, size in bytes) for this file or each file in this folder, skipping hidden and empty files."""
        if not self.exists():
            raise FileNotFoundError(f"there is nothing at {self}")
        statuses = self._system.listFiles(self._path, False)
        while statuses.hasNext():
            status = statuses.next()
            path, size = status.getPath(), status.getLen()
            if size and not path.getName().startswith(_HIDDEN_PREFIXES):
                yield StoragePath(self.spark, path.toString()), size

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._system.getContentSummary(self._path).getLength()

    def row_groups(self) -> int:
        """Read the number of row groups from a Parquet file's footer."""
        reader = self._java("org.apache.parquet.hadoop.ParquetFileReader")
        return reader.readFooter(self._system.getConf(), self._path).getBlocks().size()

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def rename(self, target: StoragePath) -> None:
        """Move to `target`, which must not exist yet."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def remove(self) -> None:
        """Delete recursively. Use only on paths that the caller wrote during this run."""
        self._system.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._system.deleteOnExit(self._path)

    def write_text(self, text: str) -> None:
        """Create a small file atomically."""
        temp_file = (
            StoragePath(self.spark, self._text.rpartition("/")[0])
            / f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.rename(self)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    @contextmanager
    def lines(self) -> Iterator[Iterator[str]]:
        """Open a UTF-8 file and iterate lazily over its lines."""
        io = self.spark._jvm.java.io
        reader = io.BufferedReader(
            io.InputStreamReader(self._system.open(self._path), "UTF-8")
        )
        try:
            yield (line + "\n" for line in iter(reader.readLine, None))
        finally:
            reader.close()


def new_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Stream the `path` of each new file, a bounded number per micro-batch, without reading file contents."""
    reader = spark.readStream.format("binaryFile").options(**FILE_STREAM_OPTIONS)
    files_df = reader.schema(
        "path string, modificationTime timestamp, length bigint, content binary"
    ).load(pattern)
    return files_df.select(decode_uri("_metadata.file_path").alias("path"))


def decode_uri(uri_column: str) -> Column:
    """Percent-decode a file URI reported by Spark. Unlike form decoding, this preserves plus signs."""
    return F.url_decode(F.replace(uri_column, F.lit("+"), F.lit("%2B")))
