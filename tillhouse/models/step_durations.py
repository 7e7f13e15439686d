"""Regression of step duration on input size, to distinguish slow runs from large ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.lookup import Lookup
from tillhouse.plans.model import open_tables
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.telemetry.audit import SUCCESS_STATUSES

MIN_RUNS = 5
SLOW_FACTOR = 3

# Tolerance so that floating-point error doesn't flag runs as slow when the fit is perfect.
_EPSILON_SECONDS = 1e-9


def fit_step_duration_model(audit_df: DataFrame) -> DataFrame:
    """Fit a least-squares line of seconds on records per step, and count runs more than three RMSEs above it."""
    runs_df = (
        audit_df.filter(F.col("status").isin(*SUCCESS_STATUSES))
        .selectExpr(
            "step_name",
            "execution_time_seconds AS seconds",
            "records_processed AS records",
        )
        .filter("seconds > 0 AND records > 0")
    )
    fitted_df = runs_df.groupBy("step_name").agg(
        F.expr("count(*) AS run_count"),
        F.expr("min(records) < max(records) AS sizes_differ"),
        F.expr("regr_intercept(seconds, records) AS fixed_seconds"),
        F.expr("regr_slope(seconds, records) AS seconds_per_record"),
        F.expr(
            "var_pop(seconds) - regr_slope(seconds, records) * covar_pop(seconds, records) AS unexplained"
        ),
    )
    step_models = Lookup(
        fitted_df.filter(f"run_count >= {MIN_RUNS} AND sizes_differ"), "step_name"
    )
    residual = F.expr("seconds - (fixed_seconds + seconds_per_record * records)")
    threshold = (
        SLOW_FACTOR * F.sqrt(F.greatest("unexplained", F.lit(0.0))) + _EPSILON_SECONDS
    )
    return (
        step_models.join(runs_df)
        .groupBy("step_name", "run_count", "fixed_seconds", "seconds_per_record")
        .agg(
            F.sqrt(F.avg(residual * residual)).alias("rmse_seconds"),
            F.count_if(residual > threshold).alias("slow_runs"),
        )
    )


def run_step_duration_model(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Model each step's duration by row count, and count the runs that were much slower than predicted."""
    return fit_step_duration_model(open_tables(spark, location, settings)["audit_logs"])
