"""The bronze layer: raw input with source metadata. Nothing is validated or dropped here."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import whole_number
from tillhouse.functions.times import cell_instant, from_micros
from tillhouse.operators.latest import max_timestamp
from tillhouse.operators.payloads import with_json_fields
from tillhouse.operators.stacking import union_with_label
from tillhouse.plans.writing import write_table
from tillhouse.sources import schemas
from tillhouse.sources.csv_feeds import CsvFeed, read_csv_stream
from tillhouse.sources.tables import BatchedStream, LogTable, SnapshotTable
from tillhouse.streaming.running import await_queries
from tillhouse.telemetry.audit import AuditLog
from tillhouse.telemetry.events import FlowMetrics
from tillhouse.warehouse import Warehouse

# Identifies the document database. Prefixes the collection name in `source_system`.
DOCUMENT_SYSTEM = "MongoDB_Atlas"

CellParsers = Mapping[str, Callable[[str], Column]]

TILL_CELL_PARSERS: CellParsers = {
    "transaction_date": cell_instant,
    "stock_date": cell_instant,
    "quantity": whole_number,
}


def ingest_streams(
    streams: Mapping[str, DataFrame | BatchedStream],
    warehouse: Warehouse,
    interval: str | None = None,
) -> None:
    """Append each feed's stream unchanged to `bronze_<feed>`. Streams run concurrently and resume from their checkpoints.

    Returns once all available data is loaded, or keeps running if given a trigger `interval` such as "1 minute".
    """
    await_queries(
        *(
            warehouse[f"bronze_{feed}"].append_stream(stream, interval)
            for feed, stream in streams.items()
        )
    )


def ingest_csv_feeds(
    feeds: Iterable[CsvFeed],
    warehouse: Warehouse,
    audit: AuditLog,
    interval: str | None = None,
) -> None:
    """Load each feed's new files into its bronze table, and record the step in the audit log."""
    with audit.step("bronze_ingestion", "load_csv_feeds"):
        ingest_streams(
            {feed.name: read_csv_stream(warehouse.spark, feed) for feed in feeds},
            warehouse,
            interval,
        )


def summarize_loaded_files(feeds: Iterable[CsvFeed], warehouse: Warehouse) -> DataFrame:
    """Count the rows, empty cells and characters loaded from each file, so its sender can reconcile them."""

    def summarize_feed(feed: CsvFeed) -> DataFrame:
        columns = [F.col(schemas.quote_identifier(name)) for name in feed.columns]
        return (
            warehouse.read(f"bronze_{feed.name}")
            .groupBy("source_file_name")
            .agg(
                F.count("*").alias("row_count"),
                sum(F.count_if(column.isNull()) for column in columns).alias(
                    "empty_cells"
                ),
                F.sum(F.length(F.concat_ws("", *columns))).alias("cell_characters"),
            )
        )

    return union_with_label("feed", {feed.name: summarize_feed(feed) for feed in feeds})


def with_payload(messages: DataFrame, feed: str) -> DataFrame:
    """Add the parsed payload fields and `is_readable` to each message. Invalid UTF-8 is flagged as unreadable."""
    return with_json_fields(
        messages,
        F.try_validate_utf8(F.col("msg_value").cast("string")),
        schemas.PAYLOAD_FIELDS[feed],
    )


def parse_messages(messages: DataFrame, feed: str) -> DataFrame:
    """Parse each "orders" or "inventory" message into a row of typed columns. A corrupt payload yields null fields."""
    return with_payload(messages, feed).select(
        "msg_partition", "msg_offset", *schemas.PAYLOAD_FIELDS[feed], "ingested_at"
    )


def get_latest_export(exports: DataFrame) -> DataFrame:
    """Return the documents in the latest export of a collection."""
    return exports.filter(
        F.col("snapshot_at") == F.lit(max_timestamp(exports, "snapshot_at"))
    )


def parse_documents(exports: DataFrame, collection: str) -> DataFrame:
    """Parse each "customers" or "products" document into a row of typed columns. Prices are always doubles."""
    fields = schemas.COLLECTION_FIELDS[collection]
    source = F.lit(f"{DOCUMENT_SYSTEM}.{collection}").alias("source_system")
    return with_json_fields(exports, "doc_json", fields).select(
        "doc_id", *fields, "snapshot_at", source
    )


def is_snapshot_in(export_times: Collection[int]) -> Column:
    """Return a predicate matching documents exported at any of `export_times`, given in epoch microseconds."""
    return F.col("snapshot_at").isin([from_micros(time) for time in export_times])


def list_export_times(exports: DataFrame, besides: Collection[int] = ()) -> list[int]:
    """Return the distinct export times in epoch microseconds, oldest first, excluding those in `besides`."""
    filtered = exports.filter(~is_snapshot_in(besides))
    return sorted(
        row[0]
        for row in filtered.select(F.unix_micros("snapshot_at")).distinct().collect()
    )


def ingest_exports(exports: DataFrame, table: LogTable) -> None:
    """Append the exports not yet in the table, including late-arriving ones, so the SCD2 history can use them all."""
    if not table.exists():
        table.append(exports)
    elif not (
        new_exports := exports.filter(~is_snapshot_in(list_export_times(table.read())))
    ).isEmpty():
        table.append(new_exports)


def load_collection(
    exports: DataFrame, collection: str, table: SnapshotTable
) -> FlowMetrics:
    """Overwrite a bronze table with the latest export. An empty export is assumed faulty and leaves the table unchanged."""
    latest = get_latest_export(exports)
    if table.exists() and latest.isEmpty():
        return FlowMetrics(0)
    return write_table(
        parse_documents(latest, collection).withColumn(
            "ingested_at", F.current_timestamp()
        ),
        table,
    )


def cast_with_rescue(
    df: DataFrame, parsers: CellParsers = TILL_CELL_PARSERS
) -> DataFrame:
    """Cast the columns of a CSV feed. A value that fails to parse becomes null, and its raw text goes to `rescued_data`.

    `rescued_data` has a field for each cast column, and is null for rows with no parse failures.
    """
    typed_df = df.withColumns(
        {f"_{name}": parse(name) for name, parse in parsers.items()}
    )
    invalid_values = {
        name: F.when(F.col(f"_{name}").isNull(), F.col(name)) for name in parsers
    }
    rescued = F.struct(
        *(raw_value.alias(name) for name, raw_value in invalid_values.items())
    )
    return typed_df.select(
        *(
            F.col(f"_{name}").alias(name) if name in parsers else name
            for name in df.columns
        ),
        F.when(F.coalesce(*invalid_values.values()).isNotNull(), rescued).alias(
            "rescued_data"
        ),
    )


def count_rescued_cells(typed_df: DataFrame) -> DataFrame:
    """Count the cells that failed to parse, by source file, column and raw value."""
    rescued = typed_df.filter("rescued_data IS NOT NULL").select(
        "source_file_name", "rescued_data.*"
    )
    invalid_df = rescued.unpivot(
        "source_file_name", None, "column_name", "raw_value"
    ).filter("raw_value IS NOT NULL")
    return invalid_df.groupBy("source_file_name", "column_name", "raw_value").agg(
        F.count("*").alias("cell_count")
    )
