"""Tests for ingesting CSV files, document exports and Kafka topics into the bronze tables."""

from __future__ import annotations

import csv
import os
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import (
    utc_datetime,
    collect_row_counts,
    append_to_archive,
    document_row,
    create_df,
    collect_rows,
    kafka_row,
)
from tillhouse.plans import bronze
from tillhouse.settings import Broker
from tillhouse.sources import schemas, topics
from tillhouse.sources.archive import Archive
from tillhouse.sources.csv_feeds import (
    MALFORMED_COLUMN,
    CsvFeed,
    load_evolving_feed,
    read_csv_stream,
)
from tillhouse.sources.feeds import LandingFeeds
from tillhouse.sources.tables import LogTable
from tillhouse.streaming.running import await_queries
from tillhouse.telemetry.audit import AuditLog
from tillhouse.warehouse import Warehouse

REGION_COLUMNS = schemas.CSV_COLUMNS["regions"]


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "lake")


@pytest.fixture
def feed(tmp_path) -> CsvFeed:
    (tmp_path / "landing").mkdir()
    return CsvFeed("regions", str(tmp_path / "landing"), REGION_COLUMNS)


def write_feed_file(
    feed: CsvFeed, file_name: str, *rows, ending="\n", encoding="utf-8"
) -> Path:
    path = Path(feed.folder, file_name)
    with path.open("w", newline="", encoding=encoding) as file:
        csv.writer(file, lineterminator=ending).writerows(rows)
    return path


def test_each_file_is_loaded_once_with_values_unchanged(warehouse, feed):
    audit = AuditLog(warehouse["audit_logs"])
    first_rows = [
        (" 1 ", 'say "hi", twice', "two\nlines"),
        (None, None, None),
        ("#2", "back\\", "cr\r\nlf"),
        REGION_COLUMNS,
    ]
    second_rows = [("3", "Île", "野")] * 2
    write_feed_file(feed, "a b+c%.csv", REGION_COLUMNS, *first_rows)
    bronze.ingest_csv_feeds([feed], warehouse, audit)
    os.utime(
        write_feed_file(
            feed,
            "sent long ago.csv",
            REGION_COLUMNS,
            *second_rows,
            ending="\r\n",
            encoding="utf-8-sig",
        ),
        (0, 86_400),
    )
    for _ in range(2):
        bronze.ingest_csv_feeds([feed], warehouse, audit)

    raw_df = warehouse.read("bronze_regions")
    expected = [(*row, "a b+c%.csv") for row in first_rows] + [
        (*row, "sent long ago.csv") for row in second_rows
    ]
    assert collect_row_counts(
        raw_df, *REGION_COLUMNS, "source_file_name"
    ) == collect_row_counts(expected)
    assert raw_df.filter(
        "ingested_at IS NULL OR NOT endswith(source_file_path, '/landing/' || source_file_name)"
    ).isEmpty()
    assert collect_row_counts(
        bronze.summarize_loaded_files([feed], warehouse).drop("feed")
    ) == collect_row_counts([("a b+c%.csv", 4, 3, 75), ("sent long ago.csv", 2, 0, 10)])
    assert collect_row_counts(audit.table.read(), "status") == {
        ("STARTED",): 3,
        ("SUCCESS",): 3,
    }


def test_glob_characters_in_file_names_do_not_cause_duplicate_loads(warehouse, feed):
    file_names = "plain.csv", "again [1].csv", "again {2}.csv"
    for file_name in file_names:
        write_feed_file(feed, file_name, REGION_COLUMNS, ("1", "D1", "Coast"))
    bronze.ingest_csv_feeds([feed], warehouse, AuditLog(warehouse["audit_logs"]))
    assert collect_row_counts(
        warehouse.read("bronze_regions"), "source_file_name"
    ) == collect_row_counts([(file_name,) for file_name in file_names])


def test_row_with_extra_fields_is_preserved_in_malformed_column(warehouse, feed):
    write_feed_file(
        feed,
        "ragged.csv",
        REGION_COLUMNS,
        ("1", "D1", "Coast"),
        ("2", "D2", "Plains", "extra"),
    )
    bronze.ingest_csv_feeds([feed], warehouse, AuditLog(warehouse["audit_logs"]))
    raw_df = warehouse.read("bronze_regions")
    assert collect_row_counts(
        raw_df, "region_id", MALFORMED_COLUMN
    ) == collect_row_counts([("1", None), ("2", "2,D2,Plains,extra")])


def test_header_mismatch_fails_load_and_is_audited(warehouse, feed):
    audit = AuditLog(warehouse["audit_logs"])
    write_feed_file(feed, "swapped.csv", REGION_COLUMNS[::-1], ("Coast", "D1", "1"))
    with pytest.raises(StreamingQueryException):
        bronze.ingest_csv_feeds([feed], warehouse, audit)
    assert warehouse.read("bronze_regions").isEmpty()
    assert collect_row_counts(audit.table.read(), "status") == collect_row_counts(
        [("STARTED",), ("FAILED",)]
    )


def test_processing_time_trigger_keeps_loading_new_files(spark, warehouse, feed):
    table = warehouse["bronze_regions"]
    query = table.append_stream(read_csv_stream(spark, feed), every="100 milliseconds")
    try:
        for file_number in (1, 2):
            write_feed_file(
                feed, ".incomplete", REGION_COLUMNS, (file_number, "", "")
            ).rename(Path(feed.folder, f"{file_number}.csv"))
            deadline = time.monotonic() + 60
            while table.read().count() < file_number:
                assert query.isActive and time.monotonic() < deadline
    finally:
        query.stop()


def test_schema_evolution_fails_on_file_without_header(spark, tmp_path, feed):
    write_feed_file(feed, "bare.csv", ("1", "D1", "Coast"), ("2", "D2", "Plains"))
    with pytest.raises(
        StreamingQueryException, match="bare.csv has none of the columns"
    ):
        await_queries(load_evolving_feed(feed, LogTable(spark, tmp_path / "raw")))


def test_schema_evolution_maps_columns_by_each_file_header(spark, tmp_path, feed):
    def load_feed() -> LogTable:
        table = LogTable(spark, tmp_path / "raw")
        await_queries(load_evolving_feed(CsvFeed("any", feed.folder), table))
        return table

    write_feed_file(feed, "old.csv", ("id", "units"), ("1", "2"), (None, None))
    initial_files = set(load_feed().read().inputFiles())
    write_feed_file(
        feed,
        "new [1] %20.csv",
        ("shop, or.depot", "units", "id"),
        ("a\nb", "4", "3"),
        encoding="utf-8-sig",
    )
    write_feed_file(feed, "fewer.csv", ("id",), ("5",), ending="\r\n")
    write_feed_file(feed, "empty.csv")
    load_feed()

    raw_df = load_feed().read()
    assert collect_row_counts(
        raw_df, "id", "units", "`shop, or.depot`", "source_file_name"
    ) == collect_row_counts(
        [
            ("1", "2", None, "old.csv"),
            (None, None, None, "old.csv"),
            ("3", "4", "a\nb", "new [1] %20.csv"),
            ("5", None, None, "fewer.csv"),
        ]
    )
    assert initial_files < set(raw_df.inputFiles())


def test_messages_are_ingested_unchanged_and_exactly_once(spark, tmp_path, warehouse):
    # Synthetic payloads that are deliberately unparseable.
    batches = (
        [kafka_row(0, b"\xff\x00"), kafka_row(1, None)],
        [kafka_row(5, b"\xff\x00"), kafka_row(0, b"", 1)],
        [],
    )
    for batch in batches:
        append_to_archive(tmp_path, "order_messages", batch)
        bronze.ingest_streams(
            {"orders": Archive(spark, tmp_path).stream("orders")}, warehouse
        )
    assert collect_row_counts(warehouse.read("bronze_orders")) == collect_row_counts(
        sum(batches, [])
    )


def test_ingests_archived_feed_partitioned_by_column(spark, tmp_path, warehouse):
    messages = [kafka_row(0, b"a"), kafka_row(0, b"b", partition=3)]
    create_df(spark, "order_messages", messages).write.parquet(
        str(tmp_path / "order_messages.parquet"), partitionBy="msg_partition"
    )
    bronze.ingest_streams(
        {"orders": Archive(spark, tmp_path).stream("orders")}, warehouse
    )
    assert collect_row_counts(
        warehouse.read("bronze_orders"), *schemas.ENVELOPE_FIELDS
    ) == collect_row_counts(messages)


def test_empty_export_does_not_overwrite_bronze_table(spark, warehouse):
    table = warehouse["bronze_products"]
    first_doc = document_row("a", "2024-01-01", {"product_id": 1})
    second_doc = document_row("b", "2024-02-01", {"product_id": 2})
    for documents in ([first_doc], [second_doc], []):
        bronze.load_collection(
            create_df(spark, "product_docs", documents), "products", table
        )
    assert collect_rows(table.read(), "doc_id", "product_id") == [("b", "2")]
    assert "ingested_at" in table.read().columns


def test_snapshot_timestamp_is_parsed_from_export_directory_name(spark, tmp_path):
    export_dir = tmp_path / "products" / "export=20240805T030000Z"
    export_dir.mkdir(parents=True)
    (export_dir / "part.json").write_text(
        '{"_id": {"$oid": "a1"}, "product_id": 1}\n\n{"_id": "b2"}\n{"_id": "cut'
    )
    exports_df = LandingFeeds(spark, tmp_path).exports("products")
    assert [len(doc_id) for (doc_id,) in collect_rows(exports_df, "doc_id")] == [
        2,
        2,
        64,
    ]
    assert set(collect_rows(exports_df, "snapshot_at")) == {
        (utc_datetime("2024-08-05 03:00"),)
    }

    export_dir.rename(export_dir.with_name("export=latest"))
    with pytest.raises(Exception, match="not named for its time: latest"):
        LandingFeeds(spark, tmp_path).exports("products").collect()


def test_broker_options_read_credentials_from_environment(monkeypatch):
    # The broker addresses and credentials are dummy values.
    broker = Broker(
        " https://one.example:9092/ ,two.example:9092",
        user_variable="KEY",
        password_variable="SECRET",
    )
    monkeypatch.setenv("KEY", " reader\n")
    monkeypatch.delenv("SECRET", raising=False)
    with pytest.raises(LookupError, match="SECRET"):
        topics.connection_options(broker)

    monkeypatch.setenv("SECRET", 'a"b')
    options = topics.connection_options(broker)
    assert options["kafka.bootstrap.servers"] == "one.example:9092,two.example:9092"
    assert options["kafka.sasl.jaas.config"].endswith(
        'username="reader" password="a\\"b";'
    )
    assert topics.connection_options(Broker("plain.example:9092")) == {
        "kafka.bootstrap.servers": "plain.example:9092"
    }


def test_kafka_records_are_mapped_to_envelope_schema(spark):
    kafka_schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    envelopes_df = topics.as_envelopes(
        create_df(spark, kafka_schema, [kafka_row(7, b"x")[:-1]])
    )
    assert envelopes_df.dtypes == list(schemas.ENVELOPE_FIELDS.items())
    assert collect_rows(envelopes_df.drop("ingested_at")) == [kafka_row(7, b"x")[:-1]]
