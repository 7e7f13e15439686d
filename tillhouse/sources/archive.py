"""Archived Parquet feeds: a folder with one `<table>.parquet` file or directory per table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources import schemas
from tillhouse.sources.files import FILE_STREAM_OPTIONS, StoragePath, new_files
from tillhouse.sources.spreading import rebalance_scan

EXPORT_TABLES = {"customers": "customer_docs", "products": "product_docs"}

TABLE_SCHEMAS: dict[str, schemas.Fields] = {
    **{
        f"pos_{feed}": schemas.text_fields(*columns) | schemas.INGESTION_FIELDS
        for feed, columns in schemas.CSV_COLUMNS.items()
    },
    "customer_docs": schemas.DOCUMENT_FIELDS,
    "product_docs": schemas.DOCUMENT_FIELDS,
    "order_messages": schemas.ENVELOPE_FIELDS,
    "inventory_messages": schemas.ENVELOPE_FIELDS,
    "flow_events": schemas.FLOW_EVENT_FIELDS,
    "audit_logs": schemas.AUDIT_FIELDS,
    "user_region_mapping": schemas.USER_REGION_FIELDS,
}

# Maps each incremental feed to its archive table.
FEED_TABLES = {
    **{feed: f"pos_{feed}" for feed in schemas.CSV_COLUMNS},
    "orders": "order_messages",
    "inventory": "inventory_messages",
}


class Archive:
    """Reads the archived feeds and logs with their declared schemas, as batches or as streams."""

    def __init__(self, spark: SparkSession, path: object) -> None:
        self.spark = spark
        self.folder = StoragePath(spark, path)

    def read(self, table: str) -> DataFrame:
        """Read all rows of a table listed in `TABLE_SCHEMAS`."""
        return self.spark.read.schema(schemas.to_ddl(TABLE_SCHEMAS[table])).parquet(
            self._path(table).as_pattern()
        )

    def read_spread(self, table: str) -> DataFrame:
        """Read a table for per-row parsing, repartitioning it if the scan would leave most cores idle."""
        return rebalance_scan(self.read(table), self._path(table))

    def stream(self, feed: str) -> DataFrame:
        """Read an archived CSV feed or topic as a stream, which also picks up files added later."""
        table = FEED_TABLES[feed]
        reader = self.spark.readStream.schema(
            schemas.to_ddl(TABLE_SCHEMAS[table])
        ).options(**FILE_STREAM_OPTIONS)
        if not any(self._path(table).files()):
            # The table is partitioned, and recursive file lookup would disable partition discovery.
            return reader.option("recursiveFileLookup", False).parquet(
                self._path(table).as_pattern()
            )
        return rebalance_scan(reader.parquet(self._pattern(table)), self._path(table))

    def new_files(self, table: str) -> DataFrame:
        """Stream the `path` of each file in a table."""
        return new_files(self.spark, self._pattern(table))

    def read_files(self, table: str, paths: Sequence[str]) -> DataFrame:
        """Read the given files of a table, rebalancing the scan as `read_spread` does."""
        reader = self.spark.read.schema(schemas.to_ddl(TABLE_SCHEMAS[table]))
        if not any(self._path(table).files()):
            reader = reader.option("basePath", str(self._path(table)))
        return rebalance_scan(
            reader.parquet(
                *(StoragePath(self.spark, path).as_pattern() for path in paths)
            ),
            self._path(table),
        )

    def exports(self, collection: str) -> DataFrame:
        """Read every snapshot of a document collection."""
        return self.read_spread(EXPORT_TABLES[collection])

    def _path(self, table: str) -> StoragePath:
        return self.folder / f"{table}.parquet"

    def _pattern(self, table: str) -> str:
        """Return a glob matching the table's file or directory, since streaming sources reject a plain file path."""
        return f"{self.folder.as_pattern()}/{{{table}.parquet}}"
