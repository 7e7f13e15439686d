"""Tests comparing approximate aggregations with exact results."""

from __future__ import annotations

import statistics
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from tests.building import audit_row, collect_rows, transaction_row, write_archive
from tests.comparing import assert_matches_sql, run_duckdb_query
from tillhouse.crosscheck import load_query
from tillhouse.exchange.product_export import run_product_export_profile
from tillhouse.reports import estimates
from tillhouse.telemetry.health import approx_step_durations, run_approx_step_durations


def assert_is_quantile(value: float, values: list[float], probability: float) -> None:
    sorted_values = sorted(values)
    rank_tolerance = 0.001 * len(values) + 1
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    assert (
        min_rank <= max_rank
        and min_rank - rank_tolerance
        <= probability * len(values)
        <= max_rank + rank_tolerance
    )


@pytest.mark.parametrize("archive", ["small_archive", "awkward_archive"])
def test_distinct_customer_count_is_exact_at_low_cardinality(spark, request, archive):
    path = request.getfixturevalue(archive)
    estimates_df = estimates.run_approx_distinct_customers(spark, path)
    assert_matches_sql(estimates_df, path, load_query("exact_distinct_customers"))


def test_total_deduplicates_customers_across_months(spark):
    fact_df = spark.range(300_000).selectExpr(
        "'s1' AS store_id",
        "string(id % 150000) AS customer_id",
        "make_date(2024, 1 + int(id DIV 100000), 5) AS order_date",
    )
    result_df = estimates.approx_distinct_customers(
        estimates.monthly_customer_sketches(fact_df)
    ).orderBy("sales_month")
    assert [row.fact_rows for row in result_df.collect()] == [
        300_000,
        100_000,
        100_000,
        100_000,
    ]
    assert [row.approx_customers for row in result_df.collect()] == pytest.approx(
        [150_000, *[100_000] * 3], rel=0.03
    )


@pytest.mark.parametrize("tasks", [1, 13])
def test_finds_best_sellers_when_cardinality_far_exceeds_sketch_capacity(
    spark, many_tasks, tasks
):
    product_expr = """CASE WHEN id % 3 = 0 THEN 'a third' WHEN id % 999 = 1 THEN 'thinly spread' WHEN id < 1503 THEN ''
                      WHEN id % 1260 = 2 THEN 'too rare' ELSE string(id) END AS product_id"""
    sales_df = spark.range(0, 1_000_000, numPartitions=tasks).selectExpr(product_expr)
    exact_counts = dict(
        sales_df.groupBy("product_id").count().filter("count >= 800").collect()
    )
    result_rows = collect_rows(estimates.approx_best_sellers(sales_df))
    assert (
        exact_counts[""] == 1000
        and {row[0] for row in result_rows} == exact_counts.keys()
    )
    assert all(
        0 <= estimate - exact_counts[product_id] <= 100 and total == 1_000_000
        for product_id, estimate, total in result_rows
    )


def test_best_sellers_exclude_zero_quantity_and_null_product_lines(spark, tmp_path):
    transactions = [
        transaction_row(product=product_id, quantity=units)
        for product_id, units in ["11", "15", "21", "30", (None, "1")]
    ]
    result_df = estimates.run_approx_best_sellers(
        spark, write_archive(tmp_path, {"pos_transactions": transactions})
    )
    assert sorted(collect_rows(result_df)) == [("1", 2, 3), ("2", 1, 3)]


def test_step_durations_exclude_failed_runs(spark, tmp_path):
    runs = [audit_row("2024-01-01", seconds=float(n)) for n in range(1, 101)]
    runs.append(audit_row("2024-01-02", "FAILED", seconds=999.0))
    result_df = run_approx_step_durations(
        spark, write_archive(tmp_path, {"audit_logs": runs})
    )
    assert collect_rows(result_df) == [("dev", "load", 100, 50, 95, 99, 100)]


def test_best_sellers_report_is_empty_without_sales(spark, empty_archive):
    assert estimates.run_approx_best_sellers(spark, empty_archive).collect() == []


def test_duration_quantiles_are_within_rank_tolerance(spark):
    audit_df = spark.range(120_000).selectExpr(
        "'dev' AS environment",
        "if(id < 4, 'rare', 'busy') AS step_name",
        "element_at(array('SUCCESS', 'COMPLETED', 'BENCHMARK', 'FAILED'), int(id % 4) + 1) AS status",
        "if(id % 50 = 7, 0, pow(abs(hash(id)) % 10007, 2) / 7) AS execution_time_seconds",
    )
    durations_by_step = defaultdict(list)
    for _, step, status, seconds in collect_rows(audit_df):
        if status != "FAILED" and seconds > 0:
            durations_by_step[step].append(seconds)
    result_rows = collect_rows(approx_step_durations(audit_df))
    assert len(result_rows) == 2
    for _, step, run_count, *quantiles, max_duration in result_rows:
        assert (run_count, max_duration) == (
            len(durations_by_step[step]),
            max(durations_by_step[step]),
        )
        for value, probability in zip(quantiles, (0.5, 0.95, 0.99)):
            assert_is_quantile(value, durations_by_step[step], probability)


@pytest.mark.parametrize("archive", ["small_archive", "awkward_archive"])
def test_export_profile_matches_exact_statistics(spark, request, archive):
    path = request.getfixturevalue(archive)
    metrics_table = run_duckdb_query(path, load_query("product_figures"))
    profile = run_product_export_profile(spark, path).collect()
    assert [row.column_name for row in profile] == metrics_table.column_names[1:]
    for row in profile:
        values = metrics_table[row.column_name].drop_null().to_pylist()
        exact_stats = (
            statistics.mean(values),
            statistics.stdev(values),
            min(values),
            max(values),
        )
        assert (row.row_count, row.value_count) == (metrics_table.num_rows, len(values))
        assert (row.mean, row.stddev, row.min_value, row.max_value) == pytest.approx(
            exact_stats
        )
        for value, probability in ((row.p25, 0.25), (row.p50, 0.5), (row.p75, 0.75)):
            assert_is_quantile(
                round(value, 4), [round(x, 4) for x in values], probability
            )


def test_empty_export_profile_has_zero_counts(spark, empty_archive):
    assert {
        row[1:]
        for row in collect_rows(run_product_export_profile(spark, empty_archive))
    } == {(0, 0, *[None] * 7)}
