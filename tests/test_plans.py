"""Test the physical plan properties that the jobs depend on at scale."""

from __future__ import annotations

import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests import awkward
from tests.building import create_df, collect_rows, get_query_plan
from tillhouse.operators.lookup import BROADCAST_LIMIT_KEY
from tillhouse.operators.sizing import ROWS_PER_TASK_KEY
from tillhouse.plans import silver
from tillhouse.plans.model import open_tables
from tillhouse.plans.writing import write_table
from tillhouse.reports import ingestion, operations, quality, sales, stores
from tillhouse.sources.archive import Archive
from tillhouse.sources.tables import LogTable
from tillhouse.telemetry import flows, health
from tillhouse.telemetry.audit import AuditTable


def steps(df: DataFrame, operator_name: str) -> int:
    return len(
        re.findall(rf"^\(\d+\) {operator_name}\b", get_query_plan(df), re.MULTILINE)
    )


def test_sales_fact_uses_one_shuffle_and_parses_each_message_once(spark, small_archive):
    fact_df = open_tables(spark, small_archive)["fact_sales"]
    assert (
        steps(fact_df, "Exchange"),
        steps(fact_df, "BroadcastHashJoin"),
        get_query_plan(fact_df).count("from_json("),
    ) == (1, 1, 1)


def test_repartitions_only_large_files_with_few_row_groups(
    spark, tmp_path, large_archive
):
    archive = Archive(spark, large_archive)
    cores = spark.sparkContext.defaultParallelism
    archive.read("order_messages").repartition(cores).write.parquet(
        str(tmp_path / "order_messages.parquet")
    )
    assert steps(archive.read_spread("order_messages"), "Exchange") == (cores > 2)
    assert steps(archive.read_spread("pos_regions"), "Exchange") == 0
    assert (
        steps(Archive(spark, tmp_path).read_spread("order_messages"), "Exchange") == 0
    )


def test_small_files_are_read_into_balanced_partitions(spark, tmp_path, medium_archive):
    transactions_df = Archive(spark, medium_archive).read("pos_transactions")
    transactions_df.write.option("maxRecordsPerFile", 500).parquet(
        str(tmp_path / "pos_transactions.parquet")
    )
    files = [str(file) for file in tmp_path.glob("*/*.parquet")]
    partition_counts = (
        Archive(spark, tmp_path)
        .read_files("pos_transactions", files)
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert (
        max(row["count"] for row in partition_counts.collect())
        <= 1.5 * transactions_df.count() / spark.sparkContext.defaultParallelism
    )


def test_margins_are_aggregated_by_product_before_shuffle(spark, small_archive):
    shuffles = re.findall(
        r"hashpartitioning\(.*",
        get_query_plan(sales.run_profit_margins(spark, small_archive)),
    )
    assert shuffles and not any("customer_id" in keys for keys in shuffles)


def test_reconciliation_scans_each_feed_once(spark, small_archive):
    reconciled_df = quality.run_layer_reconciliation(spark, small_archive)
    assert (
        steps(reconciled_df, "Scan parquet"),
        get_query_plan(reconciled_df).count("from_json("),
    ) == (3, 2)


def test_report_prunes_unused_columns(spark, small_archive):
    brands_df = sales.run_brand_breakdown(spark, small_archive)
    assert "ReadSchema: struct<product_id:string,quantity:string>" in get_query_plan(
        brands_df
    )


def test_timestamp_filters_are_pushed_down(spark, small_archive):
    assert "GreaterThanOrEqual(log_timestamp" in get_query_plan(
        health.run_ingestion_metrics(spark, small_archive)
    )
    assert "EqualTo(snapshot_at" in get_query_plan(
        open_tables(spark, small_archive)["bronze_products"]
    )


def test_status_filter_prunes_audit_table_partitions(spark, tmp_path):
    table = AuditTable(spark, tmp_path)
    table.append(create_df(spark, "audit_logs", awkward.AUDIT_ROWS))
    assert re.search(
        r"PartitionFilters: .*status.* = SUCCESS",
        get_query_plan(health.daily_volume(table.read())),
    )


def test_latest_readings_and_error_log_avoid_window_and_global_sort(
    spark, small_archive
):
    latest_df = operations.run_latest_readings(spark, small_archive)
    errors_df = health.run_error_log(spark, small_archive)
    assert steps(latest_df, "Window") == 0 and "partial_max" in get_query_plan(
        latest_df
    )
    assert (
        steps(errors_df, "TakeOrderedAndProject"),
        steps(errors_df, "Exchange"),
    ) == (1, 0)


@pytest.mark.parametrize(
    "job",
    [
        sales.run_sales_at_historic_prices,
        sales.run_sales_by_customer_profile,
        stores.run_store_daily_trend,
        ingestion.run_message_offset_audit,
        quality.run_orphan_fact_keys,
        flows.run_flow_summary,
        health.run_failure_recovery_times,
    ],
    ids=lambda job: job.__name__,
)
def test_plan_has_no_cartesian_joins_or_python_udfs(spark, small_archive, job):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|InPandas",
        get_query_plan(job(spark, small_archive)),
    )


def test_hot_key_in_old_files_is_distributed_when_catalog_exceeds_broadcast_limit(
    spark, tmp_path, configure, many_tasks
):
    configure(
        {BROADCAST_LIMIT_KEY: "1000", "spark.sql.autoBroadcastJoinThreshold": "1000"}
    )
    configure({"spark.sql.files.maxPartitionBytes": "1m"})
    products_df = spark.range(3000).selectExpr(
        "string(id) AS product_id",
        "'Tea' AS product_name",
        "'Acme' AS product_brand",
        "2.0D AS product_retail_price",
    )
    transactions_df = spark.range(0, 240_000, numPartitions=64).selectExpr(
        "if(id % 2 = 0, '1', string(id % 3000)) AS product_id",
        *(
            f"'1' AS {column}"
            for column in (
                "transaction_date",
                "stock_date",
                "customer_id",
                "store_id",
                "quantity",
            )
        ),
        "now() AS ingested_at",
    )
    raw_table = LogTable(spark, tmp_path / "raw")
    raw_table.append(transactions_df)
    for file in tmp_path.rglob("*.parquet"):
        os.utime(file, (0, 86_400))
    priced = silver.stream_transactions(
        raw_table.read_stream(), silver.catalog(products_df)
    )
    write_table(priced, LogTable(spark, tmp_path / "priced"))
    rows_per_file = [
        pq.read_metadata(file).num_rows
        for file in (tmp_path / "priced").rglob("*.parquet")
    ]
    assert (
        len(rows_per_file) == 8
        and sum(rows_per_file) == 240_000
        and max(rows_per_file) < sum(rows_per_file) / 4
    )


@pytest.mark.parametrize("growth", [2, 4])
def test_redelivered_lines_partition_count_scales_with_input_size(
    spark, configure, growth
):
    configure({ROWS_PER_TASK_KEY: "100"})
    num_tasks = growth * spark.sparkContext.defaultParallelism
    lines_df = spark.range(0, 100 * num_tasks, numPartitions=3).selectExpr(
        "nullif(id % 25, 0) AS cell",
        "string(id % 2) AS source_file_name",
        "timestamp_seconds(0) AS ingested_at",
    )
    report_df = ingestion.redelivered_lines(lines_df, ["cell"])
    assert (
        re.findall(
            r"hashpartitioning\((?:cell|_hash)#.*, (\d+)\)", get_query_plan(report_df)
        )
        == [str(num_tasks)] * 2
    )
    counts = collect_rows(
        report_df, "source_file_name", "line_count", "redelivered_lines"
    )
    assert counts == [("1", 50 * num_tasks, 50 * num_tasks), ("0", 50 * num_tasks, 0)]
