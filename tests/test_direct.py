"""Tests for sales aggregated directly from the raw feeds."""

from __future__ import annotations

from dataclasses import replace

from tests.building import (
    document_row,
    collect_rows,
    kafka_row,
    order,
    transaction_row,
    write_archive,
)
from tillhouse.plans.model import open_tables
from tillhouse.reports.sales import product_totals
from tillhouse.settings import DEFAULT_RULES, DEFAULT_SETTINGS


def make_product_rows(*prices: float) -> list[tuple]:
    payloads = ({"product_id": "1", "product_retail_price": price} for price in prices)
    return [
        document_row(str(index), "2024-01-01", payload)
        for index, payload in enumerate(payloads)
    ]


def test_skewed_product_key_is_aggregated_without_join_explosion(spark, tmp_path):
    feeds = {
        "product_docs": make_product_rows(*[1, 3] * 25_000),
        "pos_transactions": [transaction_row(quantity="2")] * 99_999,
        "order_messages": [kafka_row(0, order(quantity=2))],
    }
    tables = open_tables(spark, write_archive(tmp_path, feeds))
    pair_count = 50_000 * 100_000
    assert collect_rows(tables["fact_sales"])[0][4:] == (
        4 * pair_count,
        2 * pair_count,
        pair_count,
        2,
    )
    assert collect_rows(product_totals(tables.product_sales())) == [
        ("1", 4 * pair_count, 2 * pair_count)
    ]


def test_price_rule_is_evaluated_per_catalog_entry(spark, tmp_path):
    archive = write_archive(
        tmp_path,
        {
            "product_docs": make_product_rows(1, 2, 90),
            "pos_transactions": [transaction_row()],
        },
    )
    settings = replace(
        DEFAULT_SETTINGS,
        rules={
            **DEFAULT_RULES,
            "silver_transactions": {"plausible": "unit_price < 10"},
        },
    )
    tables = open_tables(spark, archive, settings)
    assert collect_rows(tables["fact_sales"], "daily_revenue", "total_units_sold") == [
        (3, 2)
    ]
    assert collect_rows(product_totals(tables.product_sales())) == [("1", 3, 2)]
