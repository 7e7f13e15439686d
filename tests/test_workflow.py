"""End-to-end tests for the daily workflow and the commands that use the resulting warehouse."""

from __future__ import annotations

import csv
import json
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import DataFrame

from tests import awkward
from tests.building import (
    collect_row_counts,
    append_to_archive,
    create_df,
    collect_rows,
    kafka_row,
    order,
    transaction_row,
)
from tests.comparing import assert_matches_sql
from tests.restarting import delete_last_commit
from tillhouse import cli
from tillhouse.crosscheck import load_query
from tillhouse.operators.lookup import BROADCAST_LIMIT_KEY
from tillhouse.plans.model import StoredTables
from tillhouse.plans.workflow import daily_workflow, run_daily_workflow
from tillhouse.settings import DEFAULT_SETTINGS
from tillhouse.sources import schemas
from tillhouse.sources.archive import Archive
from tillhouse.telemetry import flows
from tillhouse.warehouse import LAYERS, Warehouse

MODEL_TABLES = [
    name
    for name, spec in (LAYERS["silver"] | LAYERS["gold"]).items()
    if not spec.supporting
]
DECLARED_TABLES = [
    "bronze_customers",
    "bronze_products",
    "order_quarantine",
    *MODEL_TABLES,
]


@pytest.fixture(scope="module")
def first_run(spark, tmp_path_factory, awkward_archive) -> tuple[Warehouse, DataFrame]:
    settings = replace(DEFAULT_SETTINGS, location=str(tmp_path_factory.mktemp("lake")))
    return Warehouse.of(spark, settings), run_daily_workflow(
        spark, awkward_archive, settings
    )


@pytest.fixture
def warehouse(first_run) -> Warehouse:
    return first_run[0]


def command(warehouse: Warehouse, *args: object) -> None:
    cli.main(["--location", str(warehouse.folder), *map(str, args)], warehouse.spark)


def test_daily_workflow_reports_written_row_counts(first_run, awkward_archive):
    assert_matches_sql(first_run[1], awkward_archive, load_query("warehouse_contents"))


@pytest.mark.parametrize("name", sorted(DECLARED_TABLES))
def test_stored_table_matches_reference_sql(warehouse, awkward_archive, name):
    stored_df = (
        warehouse.read(name).drop("ingested_at")
        if name.startswith("bronze")
        else warehouse.read(name)
    )
    assert_matches_sql(stored_df, awkward_archive, load_query(name))


@pytest.mark.parametrize(
    "name",
    [
        "profit_margins",
        "regional_store_sales",
        "layer_reconciliation",
        "table_row_counts",
        "reference_keys",
    ],
)
def test_warehouse_report_matches_reference_sql(
    spark, tmp_path, warehouse, awkward_archive, name
):
    command(warehouse, "report", name, "--output", tmp_path / "out")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")), awkward_archive, load_query(name)
    )


def test_refresh_records_quality_metrics_and_lineage(warehouse, awkward_archive):
    events_df = warehouse.read("flow_events")
    drop_rates_df = flows.expectation_drop_rates(flows.flow_summary(events_df)).drop(
        "run_date", "report_count"
    )
    table_metrics_df = drop_rates_df.withColumnRenamed("step_name", "table_name")
    assert_matches_sql(
        table_metrics_df, awkward_archive, load_query("expectation_metrics")
    )
    assert ("bronze.bronze_products", "gold.fact_sales", 3) in collect_row_counts(
        flows.dataset_lineage(events_df)
    )


def test_published_tables_and_views_are_queryable_and_reflect_warehouse_updates(
    spark, warehouse
):
    command(warehouse, "--environment", "qa", "publish")
    assert (
        spark.table("qa_gold.fact_sales").count()
        == warehouse.read("fact_sales").count()
    )
    for name in ("silver_orders", "silver_inventory", "scd2_products"):
        assert collect_row_counts(
            spark.table(f"qa_silver.{name}")
        ) == collect_row_counts(warehouse.read(name))
    health_query = """
        SELECT step_name, total_records_processed FROM qa_audit.vw_pipeline_health_summary WHERE environment = 'qa'
    """
    assert collect_rows(spark.sql(health_query)) == [("publish_tables", 0)]

    command(warehouse, "--environment", "qa", "report", "profit_margins", "--timed")
    calendar = warehouse["dim_calendar"]
    calendar.replace(calendar.read())
    command(warehouse, "--environment", "qa", "capture", "--replace-views")
    assert ("profit_margins", 1) in collect_row_counts(spark.sql(health_query))
    assert (
        spark.table("qa_gold.dim_calendar").inputFiles() == calendar.read().inputFiles()
    )


def test_sql_command_publishes_tables_with_comments_and_runs_query(
    spark, tmp_path, warehouse
):
    query = "SELECT count(*) AS customers FROM uat_gold.dim_customers"
    command(
        warehouse, "--environment", "uat", "sql", query, "--output", tmp_path / "out"
    )
    assert collect_rows(spark.read.parquet(str(tmp_path / "out"))) == [
        (warehouse.read("dim_customers").count(),)
    ]
    assert (
        spark.catalog.getTable("uat_gold.dim_customers").description
        == "The current customers."
    )
    pii_columns = [
        column.name
        for column in spark.catalog.listColumns("uat_gold.dim_customers")
        if column[1] == "PII"
    ]
    assert pii_columns == ["customer_email", "customer_phone"]


def test_old_versions_are_listed_as_unused_once_no_published_table_references_them(
    spark, tmp_path, capsys
):
    def list_unused_folders() -> list[str]:
        command(warehouse, "unused")
        return capsys.readouterr().out.split()

    warehouse = Warehouse(spark, tmp_path)
    stores = warehouse["dim_stores"]
    stores.replace(spark.range(1))
    published_folders = stores.current_folders()
    command(warehouse, "--environment", "tidy", "publish")
    stores.replace(spark.range(5))
    assert list_unused_folders() == []
    command(warehouse, "--environment", "tidy", "publish")
    assert list_unused_folders() == published_folders


def test_show_filters_rows_to_user_territory(spark, tmp_path, warehouse):
    (tmp_path / "users.csv").write_text(
        "user_email,mapped_region\nann@staff.example,Coast\n"
    )
    command(warehouse, "grant", tmp_path / "users.csv")
    command(
        warehouse,
        "show",
        "fact_sales",
        "--user",
        "ann@staff.example",
        "--output",
        tmp_path / "out",
    )
    assert set(
        collect_row_counts(spark.read.parquet(str(tmp_path / "out")), "store_id")
    ) == {("s1",), ("s3",), ("",)}


@pytest.mark.parametrize("table", cli.LIVE_TABLES)
def test_follow_populates_live_table_from_bronze(spark, tmp_path, warehouse, table):
    command(warehouse, "follow", table, "--output", tmp_path / "out")
    assert not spark.read.parquet(str(tmp_path / "out")).isEmpty()


def test_export_writes_one_csv_row_per_product(spark, warehouse, capsys):
    command(warehouse, "export")
    (folder,) = capsys.readouterr().out.split()
    assert (
        spark.read.csv(folder, header=True).count()
        == warehouse.read("dim_products").count()
    )


def test_tables_match_reference_sql_when_catalog_exceeds_broadcast_limit(
    spark, tmp_path, medium_archive, configure
):
    configure({BROADCAST_LIMIT_KEY: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"})
    warehouse = Warehouse(spark, tmp_path)
    daily_workflow(Archive(spark, medium_archive), warehouse)
    assert not StoredTables(warehouse).catalog.fits_broadcast
    for name in ("fact_sales", "order_quarantine", "silver_stores"):
        assert_matches_sql(warehouse.read(name), medium_archive, load_query(name))


def test_incremental_runs_with_crash_recovery_and_empty_run_match_full_load(
    spark, tmp_path
):
    def get_arrival_day(table: str, index: int, row: tuple) -> int:
        # Sales are priced with the catalog available at load time, so it must stay fixed to match a full load.
        if table == "product_docs":
            return 0
        return int(row[1].year == 2024) if table == "customer_docs" else index % 2

    for day in range(3):
        for table, rows in awkward.TABLE_ROWS.items():
            append_to_archive(
                tmp_path,
                table,
                [
                    row
                    for index, row in enumerate(rows)
                    if get_arrival_day(table, index, row) == day
                ],
            )
        warehouse = Warehouse(spark, tmp_path / "lake")
        daily_workflow(Archive(spark, tmp_path), warehouse)
        for name in (
            "bronze_transactions",
            "silver_transactions",
            "silver_orders",
            "scd2_stores",
        ):
            delete_last_commit(warehouse[name])
    for name in DECLARED_TABLES[2:]:
        assert_matches_sql(warehouse.read(name), tmp_path, load_query(name))


def test_failed_refresh_is_logged_and_later_runs_resume_and_publish_new_columns(
    spark, tmp_path
):
    landing = tmp_path / "landing"
    warehouse = Warehouse(spark, tmp_path / "lake")
    for feed, columns in schemas.CSV_COLUMNS.items():
        (landing / feed).mkdir(parents=True)
        with (landing / feed / "first.csv").open("w", newline="") as file:
            csv.writer(file).writerows(
                [
                    columns,
                    *(
                        [transaction_row(quantity="2")[:6]]
                        if feed == "transactions"
                        else []
                    ),
                ]
            )
    for topic in schemas.PAYLOAD_FIELDS:
        create_df(spark, "order_messages", [kafka_row(0, order())]).write.parquet(
            str(landing / topic)
        )

    def write_export(collection: str, document: dict, day: str = "20240101") -> None:
        folder = landing / collection / f"export={day}T000000Z"
        folder.mkdir(parents=True)
        (folder / "all.json").write_text(json.dumps({"_id": "a"} | document))

    write_export("products", {"product_id": 1, "product_retail_price": 5})
    with pytest.raises(Exception, match="customers"):
        command(warehouse, "--landing", landing, "daily")
    failures_df = warehouse.read("audit_logs").filter(
        "status = 'FAILED' AND contains(error_message, 'customers')"
    )
    assert collect_row_counts(failures_df, "step_name") == collect_row_counts(
        [("refresh_layers",), ("bronze_customers",)]
    )
    assert not warehouse["fact_sales"].exists()

    write_export("customers", {"customer_id": "c1"})
    command(warehouse, "--landing", landing, "ingest", "--feed", "transactions")
    command(warehouse, "--landing", landing, "daily")
    assert collect_rows(warehouse.read("fact_sales")) == [
        ("s1", "1", "c1", date(2024, 3, 1), 12.0, 3, 2, 3.5)
    ]

    write_export(
        "products", {"product_id": 1, "product_retail_price": 50}, day="20240201"
    )
    evolved_csv = "coupon,Quantity,store_id,customer_id,product_id,transaction_date\nSPRING,2,s1,c1,1,2024-03-01\n"
    (landing / "transactions" / "second.csv").write_text(evolved_csv)
    command(warehouse, "--landing", landing, "daily")
    assert collect_rows(
        spark.sql("SELECT daily_revenue, total_units_sold FROM dev_gold.fact_sales")
    ) == [(112.0, 5)]
    assert collect_row_counts(
        spark.table("dev_bronze.bronze_transactions"), "coupon"
    ) == collect_row_counts([(None,), ("SPRING",)])
