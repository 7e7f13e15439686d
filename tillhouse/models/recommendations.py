"""Product recommendations that avoid a cross join of customers and products.

Customers are clustered into taste groups, and current products are ranked once per group. Each customer is recommended
the group's top-ranked products that they haven't bought yet. Cost scales with the number of purchases rather than
with customers times products.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.operators.lookup import Lookup
from tillhouse.operators.ordered import OrderedGroups
from tillhouse.plans.model import open_tables
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.scratch import materialize

NUM_RECOMMENDATIONS = 10
NUM_TASTE_GROUPS = 24

# ALS processes all buyers of an item in one task, so products with more buyers than this are split into several items.
BUYERS_PER_ITEM = 100_000

_PURCHASES_PER_BLOCK = 10_000_000
_RANKS_PER_ROW = 10_000


def aggregate_purchases(sales_df: DataFrame) -> DataFrame:
    """Aggregate sales by customer and product. `weight` is log-scaled units, so bulk buyers don't dominate."""
    grouped = sales_df.dropna(subset=["customer_id", "product_id"]).groupBy(
        "customer_id", "product_id"
    )
    return grouped.agg(F.log1p(F.sum("total_units_sold")).alias("weight"))


def build_ratings(
    purchases_df: DataFrame, buyers_per_item: int = BUYERS_PER_ITEM
) -> DataFrame:
    """Convert purchases to (`user`, `item`, `rating`) rows, salting best sellers into multiple items."""
    salt_counts_df = purchases_df.groupBy("product_id").agg(
        F.ceil(F.count("*") / buyers_per_item).alias("items")
    )
    joined_df = Lookup(salt_counts_df.filter("items > 1"), "product_id").join(
        purchases_df, "left"
    )
    item_id = _hash_id(
        "product_id", F.pmod(F.xxhash64("customer_id", "product_id"), "items")
    )
    return joined_df.select(_hash_id("customer_id"), item_id, "weight").toDF(
        "user", "item", "rating"
    )


def assign_taste_groups(purchases_df: DataFrame) -> DataFrame:
    """Return each customer's `taste_group`, `products_bought` count and `total_weight`.

    Taste groups are k-means clusters of the normalised user factors from implicit-feedback ALS.
    """
    customers = purchases_df.groupBy("customer_id").agg(
        F.count("*").alias("products_bought"), F.sum("weight").alias("total_weight")
    )
    if not (purchase_count := purchases_df.count()):
        return customers.withColumn("taste_group", F.lit(0))
    num_blocks = max(
        purchases_df.sparkSession.sparkContext.defaultParallelism,
        purchase_count // _PURCHASES_PER_BLOCK,
    )
    als_model = (
        ALS(rank=10, maxIter=4, regParam=0.3, implicitPrefs=True, seed=1)
        .setNumBlocks(num_blocks)
        .fit(build_ratings(purchases_df))
    )
    factors_df = als_model.userFactors.select(
        "id", array_to_vector("features").alias("taste")
    )
    features_df = Normalizer(inputCol="taste", outputCol="features").transform(
        materialize(factors_df)
    )
    kmeans_model = KMeans(
        k=NUM_TASTE_GROUPS, maxIter=8, solver="row", predictionCol="taste_group", seed=1
    ).fit(features_df)
    assignments_df = kmeans_model.transform(features_df).select("id", "taste_group")
    return customers.join(assignments_df, _hash_id("customer_id") == F.col("id")).drop(
        "id"
    )


def recommend_products(
    purchases_df: DataFrame, products: DataFrame, top_k: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return `top_k` unpurchased current products per customer by `rank`, or fewer if not enough remain.

    For a customer who has bought n products, the first n + `top_k` positions of a ranking contain enough unpurchased
    ones, so limiting candidates to those positions does not change the result.
    """
    purchases_df = materialize(purchases_df)
    customers = materialize(assign_taste_groups(purchases_df))
    scores_df = materialize(
        _score_products(purchases_df, customers, products)
    ).withColumn("shortfall", -F.col("score"))
    rankings_df = (
        OrderedGroups.of(scores_df, ["taste_group"], ["shortfall", "product_id"])
        .with_row_number("place")
        .rows
    )

    positions_df = _explode_ranks(
        customers.withColumn("reach", F.col("products_bought") + top_k)
    )
    candidates_df = (
        Lookup(rankings_df, "taste_group", "place")
        .join(positions_df)
        .join(purchases_df, ["customer_id", "product_id"], "anti")
    )
    ranked_df = candidates_df.withColumn(
        "rank", F.row_number().over(Window.partitionBy("customer_id").orderBy("place"))
    )
    return ranked_df.filter(F.col("rank") <= top_k).select(
        "customer_id", "rank", "product_id", "score"
    )


def _score_products(
    purchases_df: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute each current product's `score` per group as the mean of its share of group sales and of chain sales.

    Groups are partly defined by what their members haven't bought, so the group share alone would underrate the best
    sellers that they are likely to try next.
    """
    group_totals = dict(
        customers.groupBy("taste_group").agg(F.sum("total_weight")).collect()
    )
    group_weights = F.array(
        *(
            F.expr(f"sum(if(taste_group = {group}, weight, 0))")
            for group in range(NUM_TASTE_GROUPS)
        )
    )
    weights_df = (
        purchases_df.join(customers, "customer_id")
        .groupBy("product_id")
        .agg(F.sum("weight").alias("in_chain"), group_weights.alias("in_groups"))
    )
    groups = F.array(
        *(F.struct(F.lit(group), F.lit(total)) for group, total in group_totals.items())
    )
    per_group_df = (
        products.select("product_id")
        .join(weights_df, "product_id", "left")
        .select(
            "*",
            F.inline(
                groups.cast("array<struct<taste_group: int, group_total: double>>")
            ),
        )
    )
    share_sum = F.expr("in_groups[taste_group] / group_total") + F.col(
        "in_chain"
    ) / sum(group_totals.values())
    return per_group_df.select(
        "taste_group", "product_id", F.zeroifnull(share_sum / 2).alias("score")
    )


def _explode_ranks(customers: DataFrame) -> DataFrame:
    """Explode to one row per `place` up to `reach`, in chunks so large walk-in accounts are spread across tasks."""
    chunks_df = customers.withColumn(
        "first", F.explode(F.sequence(F.lit(1), "reach", F.lit(_RANKS_PER_ROW)))
    )
    # Repartition explicitly; otherwise Spark sizes tasks by the small input rather than the exploded output.
    repartitioned_df = chunks_df.repartition(
        customers.sparkSession.sparkContext.defaultParallelism, "customer_id", "first"
    )
    positions = F.sequence(
        "first", F.least("reach", F.col("first") + _RANKS_PER_ROW - 1)
    )
    return repartitioned_df.select(
        "customer_id", "taste_group", F.explode(positions).alias("place")
    )


def _hash_id(*identifier: Column | str) -> Column:
    """Hash to the 32-bit id that ALS requires. Colliding ids share latent factors but are otherwise unaffected."""
    return F.greatest(F.hash(*identifier), F.lit(-(2**31) + 1))


def run_product_recommendations(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Recommend ten current products that each customer has not bought yet."""
    tables = open_tables(spark, location, settings)
    return recommend_products(
        aggregate_purchases(tables.sales()), tables.current("products")
    )
