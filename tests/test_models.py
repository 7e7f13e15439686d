"""Validate the models against held-out data and brute-force reference implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import create_df, collect_rows
from tests.comparing import assert_matches_sql, run_duckdb_query
from tillhouse.crosscheck import load_query
from tillhouse.models import baskets, demand, recommendations, segments, stock_risk
from tillhouse.plans.model import open_tables


def test_frequent_itemsets_match_brute_force_counts(spark):
    rng = random.Random(5)
    basket_items = [
        rng.sample(["9", "10", "a", "B", "é", ""], rng.randint(1, 4))
        for _ in range(300)
    ]
    rows = [
        ("s", str(n), date(2024, 1, 1), product)
        for n, items in enumerate(basket_items)
        for product in items * 2
    ]
    rows += [("s", None, date(2024, 1, 1), "9"), ("s", "0", date(2024, 1, 1), "rare")]
    counts = Counter(
        subset
        for items in basket_items
        for size in (2, 3, 4)
        for subset in combinations(sorted(items), size)
    )

    sales_df = create_df(
        spark,
        "store_id string, customer_id string, order_date date, product_id string",
        rows,
    )
    actual = collect_rows(
        baskets.frequent_product_sets(
            sales_df, min_baskets=2, min_support=Fraction(7, 100)
        )
    )
    expected = {
        (items, len(items), count, count / 300)
        for items, count in counts.items()
        if count >= 21
    }
    assert {(tuple(items), *metrics) for items, *metrics in actual} == expected
    assert {size for _, size, _, _ in actual} == {2, 3}


# In the medium archive a store sells about one unit a day, so the error is mostly noise: even knowing the chain's
# true daily totals leaves 0.976 of the baseline error.
@pytest.mark.parametrize(
    ("archive", "share_of_error"), [("large_archive", 0.95), ("medium_archive", 0.99)]
)
def test_forecast_beats_yearly_mean_on_holdout_weeks(
    spark, request, archive, share_of_error
):
    path = request.getfixturevalue(archive)
    forecast_df = demand.run_store_demand_forecast(spark, path)
    assert_matches_sql(
        forecast_df.drop("forecast_units"), path, load_query("demand_baseline")
    )
    actual, baseline, forecast = np.array(
        collect_rows(forecast_df, "actual_units", "baseline_units", "forecast_units")
    ).T
    assert (
        forecast.min() >= 0
        and ((forecast - actual) ** 2).sum()
        < share_of_error * ((baseline - actual) ** 2).sum()
    )


def test_forecast_learns_weekly_seasonality_without_data_leakage(spark):
    cutoff = date(2024, 6, 3)
    days = [cutoff + timedelta(offset) for offset in range(-400, 28)]
    train_rows = [
        ("s", day, 300 if day.weekday() == 5 else 100) for day in days if day < cutoff
    ]
    holdout_rows = [
        (store, day, 9999) for day in days for store in ("s", "new") if day >= cutoff
    ]
    daily_df = create_df(
        spark,
        "store_id string, sales_date date, units bigint",
        train_rows + holdout_rows,
    )
    predicted = collect_rows(
        demand.forecast(daily_df, cutoff), "store_id", "sales_date", "forecast_units"
    )
    assert predicted == [
        ("s", day, pytest.approx(300 if day.weekday() == 5 else 100, rel=0.02))
        for day in days[-28:]
    ]


def test_low_stock_risk_beats_base_rate_on_holdout_week(spark, medium_archive):
    scored_df = stock_risk.run_low_stock_risk(spark, medium_archive)
    outcomes_sql = load_query("next_reading_outcomes")
    holdout_sql = f"SELECT * EXCLUDE (is_test) FROM ({outcomes_sql}) WHERE is_test"
    assert_matches_sql(scored_df.drop("risk"), medium_archive, holdout_sql)
    base_rate = run_duckdb_query(
        medium_archive,
        f"SELECT avg(next_is_low::INT) FROM ({outcomes_sql}) WHERE NOT is_test",
    )
    labels, risk = np.array(
        collect_rows(scored_df, "next_is_low", "risk"), dtype=float
    ).T
    assert 0 <= risk.min() and risk.max() <= 1
    assert ((risk - labels) ** 2).mean() < 0.6 * (
        (base_rate[0][0].as_py() - labels) ** 2
    ).mean()


@pytest.mark.parametrize(
    "archive", ["small_archive", "medium_archive", "awkward_archive"]
)
def test_segments_are_tighter_than_revenue_quintiles(spark, request, archive):
    path = request.getfixturevalue(archive)
    segmented_df = segments.run_customer_segments(spark, path)
    assert_matches_sql(segmented_df.drop("segment"), path, load_query("buying_habits"))
    rows = np.array(
        collect_rows(
            segmented_df.orderBy("revenue"), *segments.RFM_FEATURES, "segment"
        ),
        dtype=float,
    )
    log_features = np.log1p(rows[:, :3].clip(0))
    labels = rows[:, 3].astype(int)
    points = (log_features - log_features.mean(0)) / log_features.std(0)
    assert set(labels) == set(range(5))

    distances = np.array(
        [((points - points[labels == label].mean(0)) ** 2).sum(1) for label in range(5)]
    )
    assigned_distances = distances[labels, range(len(points))]
    assert (assigned_distances <= distances.min(0)).mean() >= 0.98
    assert assigned_distances.sum() <= sum(
        ((quintile - quintile.mean(0)) ** 2).sum()
        for quintile in np.array_split(points, 5)
    )


def test_equivalent_customers_share_segment_with_fewer_than_five_distinct_points(spark):
    rfm_rows = [("a", 0, 1, 5.0), ("b", 0, 1, 5.0), ("c", 0, 1, -3.0), ("d", 0, 1, 0.0)]
    schema = (
        "customer_id string, recency_days int, purchase_days bigint, revenue double"
    )
    actual = dict(
        collect_rows(
            segments.segment_customers(create_df(spark, schema, rfm_rows)),
            "customer_id",
            "segment",
        )
    )
    assert actual["a"] == actual["b"] != actual["c"] == actual["d"]


def test_five_distinct_points_yield_five_segments_despite_imbalanced_sizes(spark):
    counts_by_revenue = {0.0: 3000, 9000.0: 3000, 30.0: 30, 40.0: 1, 9001.0: 1}
    rfm_rows = [
        (f"{revenue}-{n}", 0, 1, revenue)
        for revenue, count in counts_by_revenue.items()
        for n in range(count)
    ]
    schema = (
        "customer_id string, recency_days int, purchase_days bigint, revenue double"
    )
    assert (
        segments.segment_customers(create_df(spark, schema, rfm_rows))
        .select("segment")
        .distinct()
        .count()
        == 5
    )


def lift_over_best_sellers(train_df, holdout_df, products_df) -> float:
    """Return the ratio of holdout hits for the recommender to those for a baseline of unpurchased best sellers."""
    purchases_df = recommendations.aggregate_purchases(train_df)
    train, holdout = (
        set(collect_rows(df, "customer_id", "product_id"))
        for df in (purchases_df, holdout_df)
    )
    current_products = {row.product_id for row in products_df.collect()}
    customers = {customer for customer, _ in train}

    recommended = collect_rows(
        recommendations.recommend_products(purchases_df, products_df),
        "customer_id",
        "product_id",
    )
    assert Counter(customer for customer, _ in set(recommended)) == dict.fromkeys(
        customers, 10
    )
    assert (
        train.isdisjoint(recommended)
        and {product for _, product in recommended} <= current_products
    )

    buyer_counts = Counter(
        product for _, product in sorted(train) if product in current_products
    )
    best_sellers = [product for product, _ in buyer_counts.most_common()]
    baseline = [
        pair
        for c in customers
        for pair in [(c, p) for p in best_sellers if (c, p) not in train][:10]
    ]
    return len(holdout.intersection(recommended)) / len(holdout.intersection(baseline))


def test_recommendations_beat_best_sellers_on_holdout_purchases(spark, medium_archive):
    tables = open_tables(spark, medium_archive)
    sales_df = tables.sales()
    is_holdout = F.pmod(F.xxhash64("customer_id", "product_id"), F.lit(5)) == 0
    assert (
        lift_over_best_sellers(
            sales_df.filter(~is_holdout),
            sales_df.filter(is_holdout),
            tables.current("products"),
        )
        > 1.2
    )


def test_recommendations_beat_best_sellers_on_next_quarter(spark, medium_archive):
    tables = open_tables(spark, medium_archive)
    sales_df = tables.sales()
    is_holdout = F.col("order_date") >= date(2024, 10, 1)
    assert (
        lift_over_best_sellers(
            sales_df.filter(~is_holdout),
            sales_df.filter(is_holdout),
            tables.current("products"),
        )
        > 1
    )


def test_best_seller_buyers_are_sharded_across_items(spark):
    purchases_df = spark.range(3000).selectExpr(
        "id AS customer_id", "id < 2950 AS product_id", "1D AS weight"
    )
    sizes = Counter(
        item
        for (item,) in collect_rows(
            recommendations.build_ratings(purchases_df, buyers_per_item=100), "item"
        )
    )
    assert (len(sizes), sizes.total()) == (31, 3000) and max(sizes.values()) < 150


def test_recommends_all_unpurchased_products_for_small_catalog(spark, awkward_archive):
    tables = open_tables(spark, awkward_archive)
    current_products = {row.product_id for row in tables.current("products").collect()}
    purchases = set(
        collect_rows(
            tables.sales().dropna(subset="customer_id"), "customer_id", "product_id"
        )
    )
    recommendations_df = recommendations.run_product_recommendations(
        spark, awkward_archive
    )
    rows = collect_rows(recommendations_df, "customer_id", "product_id", "rank")
    assert {row[:2] for row in rows} == {
        (customer, product) for customer, _ in purchases for product in current_products
    } - purchases
    ranks_by_customer = defaultdict(list)
    for customer, _, rank in rows:
        ranks_by_customer[customer].append(rank)
    assert all(
        sorted(ranks) == list(range(1, len(ranks) + 1))
        for ranks in ranks_by_customer.values()
    )


@pytest.mark.parametrize(
    "job",
    [
        baskets.run_frequent_product_sets,
        demand.run_store_demand_forecast,
        stock_risk.run_low_stock_risk,
        segments.run_customer_segments,
        recommendations.run_product_recommendations,
    ],
    ids=lambda job: job.__name__,
)
def test_model_returns_no_rows_for_empty_input(spark, empty_archive, job):
    assert job(spark, empty_archive).collect() == []
