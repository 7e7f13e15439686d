"""Tests comparing dashboards and operational reports with hand-calculated results for a small synthetic retail chain."""

from __future__ import annotations

import hashlib
from datetime import date

import pytest

from tests.building import (
    utc_datetime,
    audit_row,
    collect_row_counts,
    document_row,
    flow_event,
    collect_rows,
    kafka_row,
    order,
    flow_progress_details,
    inventory_reading,
    store_row,
    transaction_row,
    write_archive,
)
from tillhouse.governance import territories
from tillhouse.reports import ingestion, operations, sales, stores
from tillhouse.telemetry import flows, health, views


def make_product_row(
    product_id: str, price: float, snapshot_date: str = "2024-01-01", **extra_fields
) -> tuple:
    return document_row(
        product_id,
        snapshot_date,
        {"product_id": product_id, "product_retail_price": price} | extra_fields,
    )


CAPTURE_METADATA = {
    "event_key": hashlib.sha256(b"job-0001-a|u1|orders").hexdigest(),
    "event_timestamp": "2024-02-27T10:00:00Z",
}

# Tea has a price of 2 and a cost of 0.5. Rice has a price of 10 and an imputed cost of 6.
SOURCE_TABLES = {
    "product_docs": [
        make_product_row("tea", 2, product_cost=0.5, product_brand="Acme"),
        make_product_row("rice", 10),
    ],
    "pos_stores": [
        store_row("s1", "2024-01-01", "Alder"),
        store_row("s2", "2024-01-01", "Birch", "r9", state="South"),
    ],
    "pos_regions": [("r1", "D1", "Coast", "regions.csv", utc_datetime("2024-01-01"))],
    "pos_transactions": [
        transaction_row("2023-03-01", "tea", quantity="5", loaded="2023-03-02"),
        transaction_row("2024-02-29", "tea", quantity="1", loaded="2024-03-01"),
        transaction_row("2024-02-29", "tea", quantity="1", loaded="2024-03-02"),
        transaction_row(
            "2024-03-01", "rice", store="s2", quantity="3", loaded="2024-03-02"
        ),
    ],
    "order_messages": [
        kafka_row(
            0,
            order("2024-03-01T10:05:00Z", product_id="tea", quantity=2, unit_price=1.5),
        ),
        # Both have a null price. The first aggregates into the same fact row as a priced order, so its units count toward cost.
        kafka_row(
            1,
            order(
                "2024-03-01T10:05:30Z",
                product_id="tea",
                order_id="o2",
                quantity=4,
                unit_price=None,
            ),
        ),
        kafka_row(
            2,
            order(
                "2024-03-01T09:00:00Z",
                product_id="tea",
                customer_id="c2",
                quantity=8,
                unit_price=None,
            ),
        ),
    ],
    "inventory_messages": [
        kafka_row(
            0, inventory_reading("2024-03-01T09:00:00Z", 1, product_id="refilled")
        ),
        kafka_row(
            1, inventory_reading("2024-03-01T10:00:00Z", 80, product_id="refilled")
        ),
        kafka_row(
            2,
            inventory_reading(
                "2024-03-01T10:00:00Z", 50, product_id="flagged", restock_flag=True
            ),
        ),
        kafka_row(3, inventory_reading("2024-03-01T10:00:00Z", 20, product_id="low")),
    ],
    "audit_logs": [
        audit_row(
            "2024-02-27 10:00",
            records=5,
            job="dlt_pipeline_job-0001",
            step="orders",
            metadata=CAPTURE_METADATA,
        ),
        audit_row(
            "2024-02-28 10:00", "FAILED", 0, 3.0, "disk", {"user": "ann@shop.example"}
        ),
        audit_row("2024-02-29 09:00", "STARTED", 0, 0.0, error=None),
        audit_row("2024-03-01 09:00", "STARTED", 0, 0.0, error=None),
        audit_row("2024-03-01 10:00", "SUCCESS", 70, 4.0),
        audit_row("2024-03-01 11:00", "FAILED", 0, 2.0, "lock"),
    ],
    "flow_events": [
        flow_event(1, "2024-02-27 10:00", flow_progress_details(rows=5)),
        flow_event(2, "2024-02-27 10:30", flow_progress_details("FAILED", rows=9)),
    ],
    "user_region_mapping": [("bob@shop.example", "Coast")],
}

EXPECTED_ORDERED = {
    sales.run_profit_margins: [(47.0, 22.5, 47.87)],
    sales.run_yoy_growth: [
        (2024, "Feb", 4, None, None),
        (2024, "Mar", 33, 10, 230),
        (2023, "Mar", 10, None, None),
    ],
    sales.run_brand_breakdown: [("Unbranded", 30, 3), ("Acme", 17, 21)],
    stores.run_regional_store_sales: [
        ("South", "Birch", "Ash", "South", 30, 1),
        ("Coast", "Alder", "Ash", "North", 17, 6),
    ],
    operations.run_order_velocity: [
        (utc_datetime("2024-03-01 09:00"), 1, 8),
        (utc_datetime("2024-03-01 10:05"), 2, 6),
    ],
    operations.run_low_inventory_alerts: [
        ("s1", "low", 20, 20, False, utc_datetime("2024-03-01 10:00")),
        ("s1", "flagged", 50, 20, True, utc_datetime("2024-03-01 10:00")),
    ],
    health.run_job_success_rates: [
        ("nightly", 5, 1, 2, 20, 70, utc_datetime("2024-03-01 11:00")),
        ("dlt_pipeline_job-0001", 1, 1, 0, 100, 5, utc_datetime("2024-02-27 10:00")),
    ],
    health.run_volume_timeline: [
        (date(2024, 2, 27), "dlt_pipeline_job-0001", 5, 1),
        (date(2024, 3, 1), "nightly", 70, 4),
    ],
    views.run_error_tracebacks: [
        (
            utc_datetime("2024-03-01 11:00"),
            "dev",
            "nightly",
            "load",
            "lock",
            None,
            "{}",
        ),
        (
            utc_datetime("2024-02-28 10:00"),
            "dev",
            "nightly",
            "load",
            "disk",
            "ann@shop.example",
            '{"user": "ann@shop.example"}',
        ),
    ],
}

EXPECTED_UNORDERED = {
    health.run_ingestion_metrics: [("load", 70, 2, utc_datetime("2024-03-01 11:00"))],
    health.run_unfinished_runs: [
        (
            "dev",
            "nightly",
            "load",
            utc_datetime("2024-02-29 09:00"),
            utc_datetime("2024-03-01 09:00"),
        )
    ],
    territories.run_governance_scope: [
        ("ann@shop.example", "ALL_REGIONS (ADMIN)"),
        ("bob@shop.example", "Coast"),
    ],
    operations.run_latest_readings: [
        ("s1", "refilled", "e", 80, 20, False, utc_datetime("2024-03-01 10:00"), False),
        ("s1", "flagged", "e", 50, 20, True, utc_datetime("2024-03-01 10:00"), True),
        ("s1", "low", "e", 20, 20, False, utc_datetime("2024-03-01 10:00"), True),
    ],
    ingestion.run_redelivered_lines: [
        ("till_2023-03-02.csv", utc_datetime("2023-03-02"), 1, 0, 0),
        ("till_2024-03-01.csv", utc_datetime("2024-03-01"), 1, 0, 0),
        ("till_2024-03-02.csv", utc_datetime("2024-03-02"), 2, 1, 50),
    ],
    ingestion.run_arrival_delays: [
        ("POS_STORE", 1, 3, 42, 75),
        ("POS_STORE", 2, 1, 2, 100),
        ("STREAM", 1, 3, 3, 100),
    ],
}


@pytest.fixture(scope="module")
def chain(tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("chain"), SOURCE_TABLES)


@pytest.mark.parametrize("report", EXPECTED_ORDERED, ids=lambda report: report.__name__)
def test_sorted_report_returns_expected_rows_in_order(spark, chain, many_tasks, report):
    assert collect_rows(report(spark, chain)) == EXPECTED_ORDERED[report]


@pytest.mark.parametrize(
    "report", EXPECTED_UNORDERED, ids=lambda report: report.__name__
)
def test_report_returns_expected_rows(spark, chain, report):
    assert collect_row_counts(report(spark, chain)) == collect_row_counts(
        EXPECTED_UNORDERED[report]
    )


def test_error_log_sorts_newest_first_and_excludes_only_null_messages(spark, chain):
    assert collect_rows(health.run_error_log(spark, chain), "error_message") == [
        ("lock",),
        ("",),
        ("disk",),
        ("",),
    ]


def test_capture_is_stale_when_flow_later_fails(spark, chain):
    stale_df = flows.run_stale_captures(spark, chain)
    assert collect_rows(
        stale_df, "captured_status", "captured_records", "status", "records_processed"
    ) == [("SUCCESS", 5, "FAILED", 9)]


def test_top_stores_breaks_tie_at_rank_ten_by_name(spark, tmp_path):
    units_by_store = dict(
        zip("ABCDEFGHILKJ", [9, 9, 8, 7, 6, 5, 4, 3, 3, 2, 2, 1], strict=True)
    )
    tables = {
        "product_docs": [make_product_row("1", 1)],
        "pos_stores": [store_row(name, "2024-01-01", name) for name in units_by_store],
        "pos_transactions": [
            transaction_row(store=name, quantity=str(units))
            for name, units in units_by_store.items()
        ],
    }
    top_stores_df = stores.run_top_stores(spark, write_archive(tmp_path, tables))
    assert collect_rows(top_stores_df, "store_name", "regional_rank") == list(
        zip("ABCDEFGHIK", [1, 1, 3, 4, 5, 6, 7, 8, 8, 10])
    )


def test_price_elasticity_is_null_until_two_week_window_is_complete(spark, tmp_path):
    units_by_day = {
        "01-17": 99,
        "01-18": 8,
        "02-01": 99,
        "02-15": 6,
        "02-16": 4,
        "03-02": 1,
    }
    tables = {
        "product_docs": [
            make_product_row("1", 2),
            make_product_row("1", 3, "2024-02-01"),
            make_product_row("1", 6, "2024-03-01"),
        ],
        "pos_transactions": [
            transaction_row(f"2024-{day}", quantity=str(units), loaded="2024-03-15")
            for day, units in units_by_day.items()
        ],
    }
    effects_df = sales.run_price_change_effects(spark, write_archive(tmp_path, tables))
    assert collect_row_counts(effects_df.drop("product_id")) == collect_row_counts(
        [
            (utc_datetime("2024-02-01"), 2, 3, 8, 6, -0.5, True),
            (utc_datetime("2024-03-01"), 3, 6, 4, 1, None, False),
        ]
    )
