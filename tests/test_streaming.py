"""Test the streaming tables. Each job is restarted for every input batch and forced to replay the previous one."""

from __future__ import annotations

import hashlib
import json
import random
import re
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import awkward
from tests.building import (
    utc_datetime,
    collect_row_counts,
    append_to_archive,
    document_row,
    collect_rows,
    kafka_row,
    order,
    get_query_plan,
    inventory_reading,
    transaction_row,
    write_archive,
)
from tests.comparing import assert_matches_sql
from tests.restarting import delete_last_commit
from tillhouse.crosscheck import load_query
from tillhouse.operators.sizing import ROWS_PER_TASK_KEY
from tillhouse.plans.model import DerivedTables
from tillhouse.settings import DEFAULT_SETTINGS
from tillhouse.sources.archive import Archive
from tillhouse.sources.tables import MergedTable
from tillhouse.streaming.dedup import UniqueOrders
from tillhouse.streaming.merges import LiveOrderVelocity, LiveSales, LiveStock
from tillhouse.streaming.running import await_queries
from tillhouse.streaming.stock_match import StockMatches

MONTHLY_SETTINGS = replace(DEFAULT_SETTINGS, period="month")

# The input feeds for each job, and whether it needs the product catalog.
JOBS = {
    LiveSales: (["transactions", "orders"], True),
    LiveOrderVelocity: (["orders"], True),
    LiveStock: (["inventory"], False),
    UniqueOrders: (["orders"], False),
    StockMatches: (["orders", "inventory"], False),
}


@pytest.fixture
def archive(spark, tmp_path) -> Archive:
    return Archive(
        spark, write_archive(tmp_path / "archive", {"product_docs": awkward.PRODUCTS})
    )


def start(job, archive: Archive, every: str | None = None):
    feeds, needs_catalog = JOBS[type(job)]
    return job.follow(
        *map(archive.stream, feeds),
        *[DerivedTables(archive)] * needs_catalog,
        every=every,
    )


def split_into_random_batches(table: str) -> list[list[tuple]]:
    rows = random.Random(4).sample(
        awkward.TABLE_ROWS[table], len(awkward.TABLE_ROWS[table])
    )
    return [rows[offset::3] for offset in range(3)]


@pytest.mark.parametrize(
    "settings",
    [DEFAULT_SETTINGS, MONTHLY_SETTINGS],
    ids=lambda settings: settings.period,
)
def test_incremental_sales_match_full_fact_rebuild(spark, tmp_path, archive, settings):
    tables = DerivedTables(archive)
    for transactions, messages in zip(
        split_into_random_batches("pos_transactions"),
        split_into_random_batches("order_messages"),
    ):
        append_to_archive(archive.folder, "pos_transactions", transactions)
        append_to_archive(archive.folder, "order_messages", messages)
        job = LiveSales(spark, tmp_path / "live", settings)
        await_queries(
            job.follow(archive.stream("transactions"), archive.stream("orders"), tables)
        )
        delete_last_commit(job.table)
    assert_matches_sql(job.read(), archive.folder, load_query("fact_sales"))


def test_live_stock_keeps_latest_reading_regardless_of_arrival_order(
    spark, tmp_path, archive
):
    for messages in [[], *split_into_random_batches("inventory_messages")]:
        append_to_archive(archive.folder, "inventory_messages", messages)
        job = LiveStock(spark, tmp_path / "live")
        await_queries(job.follow(archive.stream("inventory")))
        assert_matches_sql(job.read(), archive.folder, load_query("latest_readings"))
        delete_last_commit(job.table)


def test_order_repeated_across_batches_counts_once_per_event_time_minute(
    spark, tmp_path, archive
):
    batches = (
        [order(order_id="a"), order("2024-03-01T10:00:59Z", order_id="b", quantity=3)],
        [order("2024-06-01T08:00:00Z", order_id=None)],
        [
            order(order_id="a"),
            order("2019-01-01T00:00:30Z", order_id="a"),
            order(quantity=0),
        ],
    )
    for orders in batches:
        append_to_archive(
            archive.folder,
            "order_messages",
            [kafka_row(n, body) for n, body in enumerate(orders)],
        )
        job = LiveOrderVelocity(spark, tmp_path / "live")
        await_queries(job.follow(archive.stream("orders"), DerivedTables(archive)))
        delete_last_commit(job.table)
    assert collect_row_counts(job.read()) == collect_row_counts(
        [
            (utc_datetime("2024-03-01 10:00"), 3, 5, 2),
            (utc_datetime("2024-06-01 08:00"), 1, 1, 0),
            (utc_datetime("2019-01-01"), 1, 1, 1),
        ]
    )


def test_deduplicates_across_batches_and_restarts(spark, tmp_path, archive):
    payload, other_payload = (
        json.dumps(order(product_id=product)).encode() for product in "12"
    )
    # "junk" is a synthetic corrupt payload.
    batches = (
        [payload, payload, b"junk", None],
        [other_payload, payload + b" "],
        [payload, b"junk", other_payload],
    )
    for batch_index, values in enumerate(batches):
        append_to_archive(
            archive.folder,
            "order_messages",
            [kafka_row(n, value, batch_index) for n, value in enumerate(values)],
        )
        job = UniqueOrders(spark, tmp_path / "live")
        await_queries(job.follow(archive.stream("orders")))
        delete_last_commit(job.table)
    expected = {payload: "1", payload + b" ": "1", other_payload: "2", b"junk": None}
    assert collect_row_counts(
        job.read(), "payload_sha256", "product_id"
    ) == collect_row_counts(
        [
            (hashlib.sha256(value).hexdigest(), product)
            for value, product in expected.items()
        ]
    )


def test_joins_orders_and_readings_regardless_of_arrival_order(
    spark, tmp_path, archive
):
    def process_batch(orders: dict, readings: dict):
        append_to_archive(
            archive.folder,
            "order_messages",
            [kafka_row(*item) for item in orders.items()],
        )
        append_to_archive(
            archive.folder,
            "inventory_messages",
            [kafka_row(*item) for item in readings.items()],
        )
        job = StockMatches(spark, tmp_path / "live")
        await_queries(job.follow(archive.stream("orders"), archive.stream("inventory")))
        delete_last_commit(job.table)
        return collect_row_counts(job.read(), "order_offset", "reading_offset")

    order_before_midnight = order("2024-02-29T23:59:30Z")
    early_reading = {10: inventory_reading("2024-04-01T00:00:00Z", 5)}
    assert process_batch(
        {1: order_before_midnight, 2: order(store_id=None)}, early_reading
    ) == collect_row_counts([(1, None)])

    late_readings = {
        11: inventory_reading("2024-02-29T23:59:29.999Z", 5),
        12: inventory_reading("2024-03-01T00:00:30Z", 5),
        13: inventory_reading("2024-03-01T00:00:30.001Z", 5),
        14: inventory_reading("2024-03-01T00:00:00Z", 5, product_id="2"),
        15: inventory_reading("2024-03-01T00:00:00Z", -1),
    }
    assert process_batch(
        {3: order("2024-03-31T23:59:59Z")}, late_readings
    ) == collect_row_counts([(1, 12), (3, 10)])

    matches = process_batch(
        {4: order_before_midnight, 5: order()},
        {16: inventory_reading("2024-02-29T23:59:30Z", 5)},
    )
    assert matches == collect_row_counts(
        [(1, 12), (1, 16), (3, 10), (4, 12), (4, 16), (5, None)]
    )


@pytest.mark.parametrize(
    ("kind", "units"),
    [(LiveSales, "total_units_sold"), (LiveOrderVelocity, "units_per_minute")],
)
def test_running_stream_counts_orders_for_newly_added_product(
    spark, tmp_path, archive, kind, units
):
    job = kind(spark, tmp_path / "live")
    query = start(job, archive, every="200 milliseconds")
    try:
        append_to_archive(archive.folder, "order_messages", [kafka_row(0, order())])
        query.processAllAvailable()
        new_product = document_row(
            "n", "2024-04-01", {"product_id": "new", "product_retail_price": 1}
        )
        append_to_archive(archive.folder, "product_docs", [new_product])
        append_to_archive(
            archive.folder,
            "order_messages",
            [kafka_row(1, order(product_id="new", quantity=10))],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_rows(job.read().selectExpr(f"sum({units})")) == [(11,)]


@pytest.mark.parametrize("kind", JOBS)
def test_late_row_io_stays_constant_when_history_grows_tenfold(
    spark, tmp_path, archive, monkeypatch, kind
):
    job = kind(spark, tmp_path / "live")
    files_read = []
    original_read = MergedTable._read

    def spy_read(table, schema, folders):
        files_read.extend(
            file
            for name in folders
            for file in Path(str(table.folder / name)).glob("*.parquet")
        )
        return original_read(table, schema, folders)

    def measure_row_io(timestamps: list[str]) -> int:
        """Ingest an order and a reading for a new store at each timestamp, and count stored rows read or written."""
        append_to_archive(
            archive.folder,
            "order_messages",
            [kafka_row(hash(ts), order(ts, store_id=ts)) for ts in timestamps],
        )
        append_to_archive(
            archive.folder,
            "inventory_messages",
            [kafka_row(0, inventory_reading(ts, 5, store_id=ts)) for ts in timestamps],
        )
        existing_files = set((tmp_path / "live").rglob("*.parquet"))
        files_read.clear()
        await_queries(start(job, archive))
        files_written = set((tmp_path / "live").rglob("*.parquet")) - existing_files
        return sum(
            pq.read_metadata(file).num_rows for file in [*files_read, *files_written]
        )

    def generate_timestamps(days: range) -> list[str]:
        return [
            f"2024-03-{day:02}T{minute // 60:02}:{minute % 60:02}:00Z"
            for day in days
            for minute in range(600)
        ]

    monkeypatch.setattr(MergedTable, "_read", spy_read)
    measure_row_io(generate_timestamps(range(1, 3)))
    baseline_io = measure_row_io(["2024-03-01T12:00:00Z"])
    measure_row_io(generate_timestamps(range(3, 21)))
    assert 0 < measure_row_io(["2024-03-02T12:00:00Z"]) <= baseline_io + 2
    assert job.read().count() == 20 * 600 + 2


def test_large_batch_is_aggregated_in_bounded_partitions(
    spark, tmp_path, archive, monkeypatch, configure
):
    configure({ROWS_PER_TASK_KEY: "5"})
    job = LiveSales(spark, tmp_path / "live")
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    plans = []
    original_merge = job.table.merge

    def spy_merge(changes, mark):
        plans.append(get_query_plan(changes))
        original_merge(changes, mark)

    monkeypatch.setattr(job.table, "merge", spy_merge)
    append_to_archive(
        archive.folder,
        "pos_transactions",
        [transaction_row(customer=f"c{n % num_tasks}") for n in range(5 * num_tasks)],
    )
    await_queries(start(job, archive))
    assert re.findall(r"hashpartitioning\(store_id#.*, (\d+)\), (\w+)", *plans) == [
        (str(num_tasks), "REPARTITION_BY_NUM")
    ]
    assert collect_rows(job.read(), "total_units_sold") == [(5,)] * num_tasks
