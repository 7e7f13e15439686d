"""Test that each order message is routed to exactly one table: cleansed or quarantine."""

from __future__ import annotations

import pytest

from tests.building import (
    collect_row_counts,
    append_to_archive,
    create_df,
    kafka_row,
    order,
)
from tillhouse.plans.orders import split_orders
from tillhouse.settings import DEFAULT_RULES
from tillhouse.sources.archive import Archive
from tillhouse.sources.tables import LogTable
from tillhouse.warehouse import Warehouse

PRODUCT_SCHEMA = "doc_id string, product_id string, product_name string, product_brand string, product_retail_price double"


def split(
    warehouse: Warehouse, archive, brands: list[tuple[str, str]], **extra_rules: str
):
    """Run `split_orders` with a catalog of (product ID, brand) pairs and return accepted and quarantined order IDs."""
    spark = warehouse.spark
    rules = DEFAULT_RULES["silver_orders"] | extra_rules
    products_df = create_df(
        spark,
        PRODUCT_SCHEMA,
        [(str(n), key, "Tea", brand, 1.0) for n, (key, brand) in enumerate(brands)],
    )
    split_orders(
        Archive(spark, archive).stream("orders"), products_df, rules, warehouse
    )
    accepted_df = warehouse.read("silver_orders")
    quarantined_df = warehouse.read("order_quarantine")
    return collect_row_counts(accepted_df, "order_id"), collect_row_counts(
        quarantined_df, "order_id", "reasons"
    )


@pytest.fixture
def archive(tmp_path):
    append_to_archive(
        tmp_path,
        "order_messages",
        [
            kafka_row(n, order(order_id=key, product_id=key))
            for n, key in enumerate("ab")
        ],
    )
    return tmp_path


def test_routing_survives_failure_between_table_writes_and_catalog_change(
    spark, archive, monkeypatch
):
    def fail(*_):
        raise OSError("made-up fault")

    failing_warehouse = Warehouse(spark, archive / "lake")
    monkeypatch.setattr(failing_warehouse["order_quarantine"], "adopt", fail)
    with pytest.raises(Exception, match="made-up fault"):
        split(failing_warehouse, archive, [("a", "Acme")])
    resumed = split(Warehouse(spark, archive / "lake"), archive, [("b", "Acme")])
    assert resumed == (
        collect_row_counts([("a",)]),
        collect_row_counts([("b", "unknown_product")]),
    )


def test_message_is_parsed_once_and_validated_against_last_catalog_entry(
    spark, archive, monkeypatch
):
    plans, original_append = [], LogTable.append

    def spy_append(table, df, label):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        original_append(table, df, label)

    monkeypatch.setattr(LogTable, "append", spy_append)
    brands = [("a", "Acme"), ("a", None), ("a", "Acme"), ("b", "Acme"), ("b", None)]
    actual = split(
        Warehouse(spark, archive / "lake"),
        archive,
        brands,
        branded="product_brand IS NOT NULL",
    )
    assert actual == (
        collect_row_counts([("a",)] * 2),
        collect_row_counts([("b", "branded")]),
    )
    assert [plan.count("from_json(") for plan in plans] == [1]
