"""Predict the probability that a shelf's next reading is low, so restocking can start before the alert."""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.latest import max_timestamp
from tillhouse.plans.gold import SHELF_KEYS
from tillhouse.plans.model import open_tables
from tillhouse.reports.operations import shelf_timelines
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.scratch import materialize

TEST_PERIOD = timedelta(days=7)

# Model features as SQL expressions. If the reorder level is null, all stock counts as headroom.
_FEATURES = {
    "stock": "stock_on_hand",
    "headroom": "double(stock_on_hand) - coalesce(reorder_level, 0)",
    "has_level": "reorder_level IS NOT NULL",
    "low_now": "is_low",
}


def with_outcomes(readings_df: DataFrame) -> DataFrame:
    """Add `next_is_low` and `next_at` from the following reading. Both are null for a shelf's latest reading."""
    timelines = shelf_timelines(readings_df).with_next(
        "next", F.struct("is_low", "last_updated")
    )
    return timelines.rows.selectExpr(
        "* EXCEPT (next)", "next.is_low AS next_is_low", "next.last_updated AS next_at"
    )


def with_risk(readings_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Train on the labelled `train_df` and add the predicted `risk` to each reading, or 0.5 if `train_df` is empty.

    A regression tree on 0/1 labels predicts the fraction of low outcomes among similar readings, which is the
    probability estimate that minimises squared error.
    """
    if train_df.isEmpty():
        return readings_df.withColumn("risk", F.lit(0.5))
    tree = DecisionTreeRegressor(
        predictionCol="risk", maxDepth=5, maxBins=128, minInstancesPerNode=20, seed=1
    )
    model = tree.fit(
        _with_features(train_df).withColumn(
            "label", F.col("next_is_low").cast("double")
        )
    )
    return model.transform(_with_features(readings_df)).select(
        *readings_df.columns, "risk"
    )


def backtest(readings_df: DataFrame) -> DataFrame:
    """Train on outcomes before the last week, and return that week's predictions alongside actual outcomes."""
    outcomes_df = materialize(with_outcomes(readings_df))
    latest_ts = max_timestamp(outcomes_df, "last_updated")
    is_test = F.col("next_at") > F.lit(latest_ts and latest_ts - TEST_PERIOD)
    scored_df = with_risk(outcomes_df.filter(is_test), outcomes_df.filter(~is_test))
    return scored_df.select(
        "msg_partition", "msg_offset", *SHELF_KEYS, "next_is_low", "risk"
    )


def _with_features(readings_df: DataFrame) -> DataFrame:
    features_df = readings_df.withColumns(
        {name: F.expr(f"double({expr})") for name, expr in _FEATURES.items()}
    )
    return VectorAssembler(inputCols=list(_FEATURES), outputCol="features").transform(
        features_df
    )


def run_low_stock_risk(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """For the latest week's readings, predict the probability that the next reading is low."""
    return backtest(
        open_tables(spark, location, settings).for_rereading("silver_inventory")
    )
