"""Market basket analysis: find products that are frequently bought together."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.lookup import Lookup
from tillhouse.plans.model import open_tables
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.scratch import materialize

BASKET_KEYS = ("store_id", "customer_id", "order_date")


def frequent_product_sets(
    sales_df: DataFrame,
    min_baskets: int = 20,
    min_support: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Return all itemsets of two or more products that meet both the `min_baskets` and `min_support` thresholds.

    A basket is one customer's purchases in one store on one day. Infrequent products cannot be in a frequent itemset,
    so they are filtered out before baskets are built. This bounds basket size even for walk-in accounts.
    """
    items_df = materialize(
        sales_df.select(*BASKET_KEYS, "product_id").dropna().distinct()
    )
    total_baskets = items_df.select(*BASKET_KEYS).distinct().count()
    min_count = max(min_baskets, math.ceil(total_baskets * min_support))

    frequent = Lookup(
        items_df.groupBy("product_id")
        .count()
        .filter(F.col("count") >= min_count)
        .drop("count"),
        "product_id",
    )
    grouped_df = (
        frequent.join(items_df)
        .groupBy(*BASKET_KEYS)
        .agg(F.collect_list("product_id").alias("items"))
    )
    baskets_df = materialize(grouped_df.select("items").filter("size(items) > 1"))

    # FP-growth support is relative to its input. Subtract half a basket so rounding cannot raise the threshold.
    adjusted_support = min(1.0, (min_count - 0.5) / max(baskets_df.count(), 1))
    num_partitions = sales_df.sparkSession.sparkContext.defaultParallelism
    itemsets_df = (
        FPGrowth(minSupport=adjusted_support, numPartitions=num_partitions)
        .fit(baskets_df)
        .freqItemsets
    )
    return itemsets_df.filter(
        (F.size("items") > 1) & (F.col("freq") >= min_count)
    ).select(
        F.sort_array("items").alias("products"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("basket_count"),
        F.try_divide("freq", F.lit(total_baskets)).alias("support"),
    )


def run_frequent_product_sets(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find sets of products that are frequently bought together."""
    return frequent_product_sets(open_tables(spark, location, settings).sales())
