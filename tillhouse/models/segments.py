"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numbers import total
from tillhouse.plans.model import open_tables
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.scratch import materialize

RFM_FEATURES = ("recency_days", "purchase_days", "revenue")


def buying_habits(sales_df: DataFrame) -> DataFrame:
    """Compute each customer's days since last purchase (as of the chain's last sale), purchase days and revenue."""
    customers_df = materialize(
        sales_df.dropna(subset=["customer_id", "order_date"])
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_day"),
            F.count_distinct("order_date").alias("purchase_days"),
            total("daily_revenue").alias("revenue"),
        )
    )
    as_of_date = F.lit(customers_df.agg(F.max("last_day")).first()[0]).cast("date")
    return customers_df.withColumn(
        "recency_days", F.datediff(as_of_date, "last_day")
    ).select("customer_id", *RFM_FEATURES)


def segment_customers(rfm_df: DataFrame, num_segments: int = 5) -> DataFrame:
    """Add each customer's k-means `segment`.

    Features are log-transformed and standardised so that a few very large accounts don't dominate the clustering.
    """
    log_cols = [F.log1p(F.greatest(name, F.lit(0))) for name in RFM_FEATURES]
    customer_count, *moments = rfm_df.agg(
        F.count("*"), *(F.array(F.avg(col), F.stddev_pop(col)) for col in log_cols)
    ).first()
    if not customer_count:
        return rfm_df.withColumn("segment", F.lit(0))
    scaled_features = F.array(
        *(
            (col - mean) / (stddev or 1.0)
            for col, (mean, stddev) in zip(log_cols, moments)
        )
    )
    features_df = rfm_df.withColumn("features", array_to_vector(scaled_features))
    # Only the row solver handles fewer distinct points than clusters.
    kmeans = KMeans(
        k=num_segments,
        predictionCol="segment",
        maxIter=50,
        tol=0.01,
        solver="row",
        seed=1,
    )
    model = kmeans.fit(features_df)
    if len(model.clusterCenters()) < num_segments:
        # When nearly all customers share a few points, the default two initialisation steps can miss the rest.
        model = kmeans.setInitSteps(4 * num_segments).fit(features_df)
    return model.transform(features_df).drop("features")


def run_customer_segments(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value."""
    return segment_customers(
        buying_habits(open_tables(spark, location, settings).sales())
    )
