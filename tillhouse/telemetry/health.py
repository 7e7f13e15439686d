"""Platform dashboard queries over the audit log: volumes, failures and recovery times."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numbers import percent, rounded
from tillhouse.functions.times import is_since_24h_before, utc_date
from tillhouse.operators.latest import max_timestamp
from tillhouse.operators.ordered import OrderedGroups
from tillhouse.plans.model import open_tables
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources import schemas
from tillhouse.telemetry.audit import (
    BENCHMARK,
    FAILED,
    STARTED,
    SUCCESS_STATUSES,
    SUCCESS,
)
from tillhouse.telemetry.flows import JOB_PREFIX

_STEP_KEY = ("environment", "pipeline_name", "step_name")


def job_success_rates(audit_df: DataFrame) -> DataFrame:
    """Return success and failure counts and the success rate per job, most recently active first.

    The denominator is all of a job's log rows, including STARTED rows, so a job that never fails shows about 50%.
    Use the health view for the rate over finished runs.
    """
    success_count = F.count_if(F.col("status") == SUCCESS)
    job_stats_df = audit_df.groupBy("pipeline_name").agg(
        F.count("*").alias("total_runs"),
        success_count.alias("successful_runs"),
        F.count_if(F.col("status") == FAILED).alias("failed_runs"),
        rounded(percent(success_count, F.count("*"))).alias("success_rate_pct"),
        F.sum("records_processed").alias("total_records_processed"),
        F.max("log_timestamp").alias("last_execution_utc"),
    )
    return job_stats_df.orderBy(F.desc("last_execution_utc"))


def ingestion_metrics(audit_df: DataFrame, as_of: datetime | None) -> DataFrame:
    """Return the record count, mean duration and last activity time per step since 24 hours before `as_of`."""
    recent_df = audit_df.filter(is_since_24h_before("log_timestamp", as_of))
    return recent_df.groupBy(F.col("step_name").alias("stream_name")).agg(
        F.sum("records_processed").alias("total_records_ingested"),
        rounded(F.avg("execution_time_seconds"), 4).alias("avg_duration_sec"),
        F.max("log_timestamp").alias("last_stream_sync_utc"),
    )


def daily_volume(audit_df: DataFrame) -> DataFrame:
    """Return the record count and mean duration of successful steps per day and job."""
    success_df = audit_df.filter(F.col("status") == SUCCESS)
    daily_df = success_df.groupBy(
        utc_date("log_timestamp").alias("execution_date"), "pipeline_name"
    ).agg(
        F.sum("records_processed").alias("daily_records_processed"),
        rounded(F.avg("execution_time_seconds"), 4).alias("avg_execution_time_sec"),
    )
    return daily_df.orderBy("execution_date")


def recent_errors(
    audit_df: DataFrame, limit: int = 50, skip_empty_messages: bool = False
) -> DataFrame:
    """Return the latest audit rows with a FAILED status or an error message.

    Jobs log an empty message when there is no error. Those rows are included unless `skip_empty_messages` is set.
    """
    message = F.col("error_message")
    has_message = message != "" if skip_empty_messages else message.isNotNull()
    errors_df = audit_df.filter((F.col("status") == FAILED) | has_message)
    output_cols = (
        "log_timestamp",
        "pipeline_name",
        "step_name",
        "error_message",
        "execution_time_seconds",
        "metadata",
    )
    return _newest(errors_df.select(*output_cols), limit)


def recent_captured_flows(audit_df: DataFrame, limit: int = 20) -> DataFrame:
    """Return the latest audit rows captured from an event log, as a quick check that telemetry is arriving."""
    return _newest(
        audit_df.filter(F.col("pipeline_name").startswith(JOB_PREFIX)).select(
            *schemas.AUDIT_FIELDS
        ),
        limit,
    )


def benchmark_throughput(audit_df: DataFrame) -> DataFrame:
    """Return records per second for each benchmark run. A run too short to measure is treated as one second."""
    duration_seconds = F.expr(
        "if(execution_time_seconds > 0, execution_time_seconds, 1)"
    )
    return audit_df.filter(F.col("status") == BENCHMARK).select(
        "log_timestamp",
        "environment",
        F.col("step_name").alias("query_name"),
        "records_processed",
        "execution_time_seconds",
        rounded(F.col("records_processed") / duration_seconds).alias(
            "records_per_second"
        ),
    )


def failure_recovery_times(audit_df: DataFrame) -> DataFrame:
    """Return each failure with its step's next success time and the time to recovery, both null if unresolved."""
    status = F.col("status")
    outcomes_df = (
        audit_df.filter(status.isin(FAILED, *SUCCESS_STATUSES))
        .groupBy(*_STEP_KEY, "log_timestamp")
        .agg(
            F.bool_or(status == FAILED).alias("failed"),
            F.bool_or(status != FAILED).alias("succeeded"),
        )
    )
    success_time = F.when(F.col("succeeded"), F.col("log_timestamp"))
    timeline = OrderedGroups.of(outcomes_df, _STEP_KEY, ["log_timestamp"]).with_next(
        "recovered_at", success_time
    )
    return timeline.rows.filter("failed").selectExpr(
        *_STEP_KEY,
        "log_timestamp AS failed_at",
        "recovered_at",
        "(unix_micros(recovered_at) - unix_micros(log_timestamp)) / 1e6 AS recovery_seconds",
    )


def unfinished_runs(audit_df: DataFrame) -> DataFrame:
    """Return runs with no terminal status before their step's next start, along with the restart time, if any.

    A killed job cannot log its failure, so success rates miss it. Status matching is case-insensitive here. A terminal
    status with the same timestamp as a start ends both that run and the previous one.
    """
    status = F.upper("status")
    events_df = (
        audit_df.filter(status.isin(STARTED, FAILED, *SUCCESS_STATUSES))
        .groupBy(*_STEP_KEY, "log_timestamp")
        .agg(F.bool_or(status != STARTED).alias("ended"))
    )
    timeline = OrderedGroups.of(events_df, _STEP_KEY, ["log_timestamp"])
    with_next_df = timeline.with_next("next", F.struct("log_timestamp", "ended")).rows
    return with_next_df.filter("NOT ended AND next.ended IS NOT TRUE").selectExpr(
        *_STEP_KEY, "log_timestamp AS started_at", "next.log_timestamp AS restarted_at"
    )


def approx_step_durations(audit_df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate p50, p95 and p99 durations per step and benchmark, with a rank error of at most 1 / `accuracy`."""
    duration_seconds = F.col("execution_time_seconds")
    timed_runs_df = audit_df.filter(
        F.col("status").isin(BENCHMARK, *SUCCESS_STATUSES) & (duration_seconds > 0)
    )
    quantiles = F.percentile_approx(duration_seconds, [0.5, 0.95, 0.99], accuracy)
    return timed_runs_df.groupBy("environment", "step_name").agg(
        F.count("*").alias("run_count"),
        quantiles[0].alias("p50_seconds"),
        quantiles[1].alias("p95_seconds"),
        quantiles[2].alias("p99_seconds"),
        F.max(duration_seconds).alias("max_seconds"),
    )


def _newest(rows: DataFrame, limit: int) -> DataFrame:
    """Return the latest `limit` rows, breaking timestamp ties on the other columns so the result is deterministic."""
    tiebreaker_cols = (name for name in rows.columns if name != "log_timestamp")
    return rows.orderBy(F.desc("log_timestamp"), *tiebreaker_cols).limit(limit)


def run_job_success_rates(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each job's success and failure counts, and its success rate over all its log rows."""
    return job_success_rates(open_tables(spark, location, settings)["audit_logs"])


def run_ingestion_metrics(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the record count, mean duration and last activity time per step for the last 24 hours of the log."""
    audit_df = open_tables(spark, location, settings)["audit_logs"]
    return ingestion_metrics(audit_df, max_timestamp(audit_df, "log_timestamp"))


def run_volume_timeline(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the record count and mean duration of successful steps per day and job."""
    return daily_volume(open_tables(spark, location, settings)["audit_logs"])


def run_error_log(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the latest 50 audit rows with a FAILED status or an error message."""
    return recent_errors(open_tables(spark, location, settings)["audit_logs"])


def run_recent_captured_flows(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the latest 20 captured flows to verify that telemetry is arriving."""
    return recent_captured_flows(open_tables(spark, location, settings)["audit_logs"])


def run_benchmark_throughput(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return records per second for each benchmark run."""
    return benchmark_throughput(open_tables(spark, location, settings)["audit_logs"])


def run_failure_recovery_times(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the time to recovery for each step failure, or null if it is unresolved."""
    return failure_recovery_times(open_tables(spark, location, settings)["audit_logs"])


def run_unfinished_runs(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return step runs that started but never logged a terminal status."""
    return unfinished_runs(open_tables(spark, location, settings)["audit_logs"])


def run_approx_step_durations(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate p50, p95 and p99 durations per step and benchmark."""
    return approx_step_durations(open_tables(spark, location, settings)["audit_logs"])
