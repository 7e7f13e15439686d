"""Approximate sales metrics from sketches, whose size is independent of the number of customers or products."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.sketches import (
    distinct_sketch,
    estimate_distinct_count,
    merge_sketches,
)
from tillhouse.functions.times import month_start
from tillhouse.plans import silver
from tillhouse.plans.model import open_tables
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.warehouse import Warehouse

_MERGE_BUCKETS = 256


def monthly_customer_sketches(fact_sales: DataFrame) -> DataFrame:
    """Build a distinct-customer sketch per store and month, which can be stored and later merged across months."""
    return (
        fact_sales.dropna(subset=["store_id", "customer_id", "order_date"])
        .groupBy("store_id", month_start("order_date").alias("sales_month"))
        .agg(
            F.count("*").alias("fact_rows"),
            distinct_sketch("customer_id").alias("customers"),
        )
    )


def approx_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per store and month, plus an all-time total per store with a null month."""
    store_col, month_col = "store_id", "sales_month"
    return sketches.groupingSets(
        [[store_col, month_col], [store_col]], store_col, month_col
    ).agg(
        F.sum("fact_rows").alias("fact_rows"),
        estimate_distinct_count(merge_sketches("customers")).alias("approx_customers"),
    )


def approx_best_sellers(lines: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return all products with at least `min_share` of line items. Products at 90% of that threshold may also appear.

    A frequent-items sketch with m counters never undercounts, and overcounts by at most 3.5 / m of all lines,
    regardless of input order. Partial sketches are merged in two stages so that no single task receives them all.
    """
    num_counters = math.ceil(35 / min_share)
    top_k = math.ceil(1.2 / min_share)
    sketches = (
        lines.withColumn("merger", F.spark_partition_id() % _MERGE_BUCKETS)
        .groupBy("merger")
        .agg(
            F.expr(f"approx_top_k_accumulate(product_id, {num_counters}) AS sketch"),
            F.count("*").alias("lines"),
        )
    )
    # Group by a constant key because Spark cannot combine an empty set of sketches.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        F.sum("lines").alias("total_lines"),
    )
    top_products = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k}))", "total_lines"
    )
    return top_products.toDF("product_id", "approx_lines", "total_lines").filter(
        f"approx_lines >= {min_share:f} * total_lines"
    )


def run_approx_distinct_customers(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write customer sketches per store and month, then estimate distinct counts from the stored sketches only."""
    sketches = monthly_customer_sketches(
        open_tables(spark, location, settings)["fact_sales"]
    )
    return approx_distinct_customers(
        Warehouse.beside(spark, settings)["customer_sketches"].replace(sketches)
    )


def run_approx_best_sellers(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report products with at least 0.1% of all POS line items, with their estimated line counts."""
    return approx_best_sellers(
        silver.get_sold_lines(
            open_tables(spark, location, settings)["bronze_transactions"]
        )
    )
