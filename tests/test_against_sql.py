"""Compare every job expressible in SQL with its DuckDB reference query, on realistic and edge-case data."""

from __future__ import annotations

import pytest

from tests.comparing import assert_matches_sql
from tillhouse.crosscheck import load_query
from tillhouse.exchange import master_keys
from tillhouse.governance import masking, territories
from tillhouse.models import baskets, step_durations
from tillhouse.plans import backfill, builds
from tillhouse.reports import ingestion, operations, quality, sales, stores
from tillhouse.telemetry import capture, flows, health, steps, views

JOBS = [
    backfill.run_incremental_refresh,
    builds.run_bronze_customers,
    builds.run_bronze_products,
    builds.run_bronze_orders_parsed,
    builds.run_bronze_inventory_parsed,
    builds.run_csv_rescued_cells,
    builds.run_silver_stores,
    builds.run_silver_products,
    builds.run_silver_orders,
    builds.run_silver_inventory,
    builds.run_silver_transactions,
    builds.run_order_quarantine,
    builds.run_scd2_customers,
    builds.run_scd2_products,
    builds.run_customer_change_feed,
    builds.run_fact_sales,
    builds.run_fact_inventory,
    builds.run_dim_customers,
    builds.run_dim_products,
    builds.run_dim_stores,
    builds.run_dim_calendar,
    sales.run_profit_margins,
    sales.run_yoy_growth,
    sales.run_brand_breakdown,
    sales.run_return_rates,
    sales.run_sales_at_historic_prices,
    sales.run_sales_by_customer_profile,
    sales.run_price_change_effects,
    stores.run_regional_store_sales,
    stores.run_top_stores,
    stores.run_top_stores_by_region,
    stores.run_sales_rollup,
    stores.run_store_daily_trend,
    operations.run_order_velocity,
    operations.run_latest_readings,
    operations.run_low_inventory_alerts,
    operations.run_stock_cover_days,
    operations.run_low_stock_episodes,
    ingestion.run_table_row_counts,
    ingestion.run_ingest_file_profile,
    ingestion.run_redelivered_lines,
    ingestion.run_arrival_delays,
    ingestion.run_message_offset_audit,
    quality.run_expectation_metrics,
    quality.run_layer_reconciliation,
    quality.run_orphan_fact_keys,
    quality.run_duplicate_customer_groups,
    masking.run_masked_customers,
    territories.run_governance_scope,
    territories.run_regional_sales_for_user,
    steps.run_audit_append,
    capture.run_capture_watermark,
    capture.run_telemetry_capture,
    flows.run_audit_failure_rows,
    flows.run_flow_summary,
    flows.run_expectation_drop_rates,
    flows.run_stale_captures,
    flows.run_dataset_lineage,
    views.run_health_summary,
    views.run_error_tracebacks,
    health.run_job_success_rates,
    health.run_ingestion_metrics,
    health.run_volume_timeline,
    health.run_error_log,
    health.run_recent_captured_flows,
    health.run_benchmark_throughput,
    health.run_failure_recovery_times,
    health.run_unfinished_runs,
    baskets.run_frequent_product_sets,
    step_durations.run_step_duration_model,
    master_keys.run_reference_keys,
]


@pytest.mark.parametrize("archive", ["small_archive", "awkward_archive"])
@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, request, job, archive):
    archive_path = request.getfixturevalue(archive)
    rewritten_columns = ("metadata",) if job is steps.run_audit_append else ()
    assert_matches_sql(
        job(spark, archive_path),
        archive_path,
        load_query(job.__name__.removeprefix("run_")),
        rewritten_columns,
    )


@pytest.mark.parametrize(
    "job",
    [
        builds.run_silver_transactions,
        builds.run_order_quarantine,
        builds.run_fact_sales,
        stores.run_sales_rollup,
        operations.run_low_stock_episodes,
        territories.run_regional_sales_for_user,
        capture.run_telemetry_capture,
        health.run_failure_recovery_times,
    ],
    ids=lambda job: job.__name__,
)
def test_large_input_query_plans_match_reference_sql(
    spark, small_archive, configure, many_tasks, job
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.ansi.enabled": "false",
        }
    )
    assert_matches_sql(
        job(spark, small_archive),
        small_archive,
        load_query(job.__name__.removeprefix("run_")),
    )
