"""Run pipeline steps and benchmark queries with audit logging, and bulk-append audit rows."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans.model import open_tables
from tillhouse.plans.writing import write_table
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.tables import SnapshotTable, StreamTable
from tillhouse.telemetry.audit import BENCHMARK, AuditLog, build_audit_rows
from tillhouse.warehouse import Warehouse

# Record count logged for streaming steps, since a stream has no final row count.
STREAM_RECORD_COUNT_SENTINEL = -1

TIMING_SUITE = "timing_suite"


def run_step(
    audit: AuditLog,
    pipeline: str,
    step: str,
    build_df: Callable[[], DataFrame],
    table: SnapshotTable | StreamTable,
    count_rows: bool = False,
) -> DataFrame:
    """Build and write a DataFrame with audit logging, then read the table back. The row count comes from the write."""
    with audit.step(pipeline, step) as run:
        df = build_df()
        write_result = write_table(df, table)
        if count_rows:
            run.records = (
                STREAM_RECORD_COUNT_SENTINEL if df.isStreaming else write_result.rows
            )
    return table.read()


def time_query(
    audit: AuditLog, name: str, build_df: Callable[[], DataFrame]
) -> tuple[int, float]:
    """Run a query to completion, log a BENCHMARK row, and return the row count and elapsed seconds.

    Writing to the noop sink forces every column to be computed. A plain count would let Spark skip most of the work.
    """
    start_time = time.monotonic()
    observation = Observation()
    build_df().observe(observation, F.count("*").alias("rows")).write.format(
        "noop"
    ).mode("append").save()
    elapsed_seconds = time.monotonic() - start_time
    row_count = observation.get["rows"]
    audit.log(TIMING_SUITE, name, BENCHMARK, row_count, elapsed_seconds)
    return row_count, elapsed_seconds


def run_audit_append(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Standardise run log rows, append them to a scratch audit table, and return its rows with a `user_id` column."""
    table = Warehouse.scratch(spark)["audit_logs"]
    table.create()
    table.append(
        build_audit_rows(
            open_tables(spark, location, settings).for_parsing("audit_logs")
        )
    )
    return table.read().withColumn("user_id", F.get_json_object("metadata", "$.user"))
