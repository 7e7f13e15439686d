"""Incrementally load completed flows from the event log into the audit log, exactly once, for many jobs in one pass."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.json_text import to_json_object
from tillhouse.functions.times import SECONDS_PER_DAY, from_micros
from tillhouse.operators.payloads import with_json_fields
from tillhouse.plans.model import open_tables
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.archive import Archive
from tillhouse.sources.literal import create_literal_df
from tillhouse.sources.tables import BATCH_COLUMN
from tillhouse.telemetry.audit import (
    CAPTURED,
    FAILED,
    IMPORTED,
    AuditLog,
    AuditTable,
    generate_label,
)
from tillhouse.telemetry.flows import flow_summary, format_job_name
from tillhouse.telemetry.views import replace_session_views
from tillhouse.warehouse import Warehouse

WORKFLOW_NAME = "daily_workflow"
LOOKBACK_MICROS = 7 * SECONDS_PER_DAY * 1_000_000

# Maximum number of watermark predicates pushed down in a filter. Jobs with similar watermarks share a predicate.
_PUSHED_MARKS = 16


class _CaptureWatermarks(NamedTuple):
    """Watermarks by job ID and by job name, and the latest imported log timestamp, all in epoch microseconds."""

    by_id: dict[str, int | None]
    by_name: dict[str, int | None]
    imported_up_to: int | None


def capture_flows(
    events: DataFrame,
    audit: AuditLog,
    job_ids: Sequence[str] | None = None,
    replace_views: bool = False,
) -> DataFrame:
    """Atomically append the flows that are new since the last capture and return the appended rows.

    If `job_ids` is omitted, all jobs in the event log are captured, which requires a full scan of the job ID column.
    The capture itself is audited. Watermarks are derived from the captured rows, so they stay in sync with the data.
    """
    table = audit.table
    label = generate_label(CAPTURED)
    table.create()
    with audit.step(WORKFLOW_NAME, "capture_flows", job_ids=job_ids):
        watermarks = _get_watermarks(events, table, job_ids)
        summaries = flow_summary(_filter_since_last_capture(events, watermarks))
        rows = _summaries_to_audit_rows(
            _deduplicate_by_event_key(summaries), audit.environment
        )
        table.append(
            rows.join(
                _get_captured_flows(table, watermarks),
                ["pipeline_name", "event_key"],
                "anti",
            ),
            label,
        )
        if replace_views:
            replace_session_views(table.read())
    return table.read(label)


def capture_watermark(audit_rows: DataFrame) -> DataFrame:
    """Return the latest captured event timestamp for each job in the audit log, or null if it has none."""
    parsed_df = _with_event_time(audit_rows)
    return parsed_df.groupBy("pipeline_name").agg(
        F.max("event_timestamp").alias("last_event_timestamp")
    )


def _get_watermarks(
    events: DataFrame, table: AuditTable, job_ids: Sequence[str] | None
) -> _CaptureWatermarks:
    """Compute the capture watermarks, collecting one row per job to the driver.

    Rows captured by this module store their event time in `log_timestamp`, so their metadata needs no parsing.
    """
    if job_ids is None:
        ids = events.select("origin.pipeline_id").dropna()
    else:
        ids = create_literal_df(
            table.spark, [[job_id] for job_id in job_ids], {"pipeline_id": "string"}
        )
    rows = table.read_labelled()
    label = F.col(BATCH_COLUMN)
    job_name = F.col("pipeline_name")
    other_rows = rows.filter(
        ~label.startswith(CAPTURED) & job_name.startswith(format_job_name(F.lit("")))
    )
    source_dfs = (
        ids.distinct().withColumn(
            "pipeline_name", format_job_name(F.col("pipeline_id"))
        ),
        rows.filter(label.startswith(CAPTURED)).select(
            job_name, F.unix_micros("log_timestamp").alias("mark")
        ),
        _with_event_time(other_rows).select(
            job_name, F.unix_micros("event_timestamp").alias("mark")
        ),
        rows.filter(label.startswith(IMPORTED)).select(
            F.unix_micros("log_timestamp").alias("imported")
        ),
    )
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), source_dfs
    )
    jobs = (
        union_df.groupBy(job_name)
        .agg(F.collect_set("pipeline_id"), F.max("mark"), F.max("imported"))
        .collect()
    )
    return _CaptureWatermarks(
        {
            job_id: watermark
            for _, pipeline_ids, watermark, _ in jobs
            for job_id in pipeline_ids
        },
        {job: watermark for job, pipeline_ids, watermark, _ in jobs if pipeline_ids},
        next(
            (imported_up_to for job, _, _, imported_up_to in jobs if job is None), None
        ),
    )


def _with_event_time(audit_rows: DataFrame) -> DataFrame:
    return with_json_fields(audit_rows, "metadata", {"event_timestamp": "timestamp"})


def _filter_since_last_capture(
    events: DataFrame, watermarks: _CaptureWatermarks
) -> DataFrame:
    """Return the events at or after each job's watermark.

    The bound is inclusive because another flow may have ended at the same timestamp.
    """
    recent_events = events.filter(
        _watermark_predicate("origin.pipeline_id", "event_timestamp", watermarks.by_id)
    )
    bounds = create_literal_df(
        events.sparkSession,
        list(watermarks.by_id.items()),
        {"job": "string", "mark": "bigint"},
    )
    return recent_events.join(
        bounds,
        F.expr("origin.pipeline_id = job AND unix_micros(event_timestamp) < mark"),
        "anti",
    )


def _get_captured_flows(table: AuditTable, watermarks: _CaptureWatermarks) -> DataFrame:
    """Return the keys of flows already in the audit log, to avoid appending duplicates.

    Looks back one week from each job's watermark and one week from the end of any imported log.
    """
    cutoffs = {
        job: micros - LOOKBACK_MICROS
        for job, micros in watermarks.by_name.items()
        if micros is not None
    }
    rows = table.read_kind(CAPTURED).filter(
        _watermark_predicate("pipeline_name", "log_timestamp", cutoffs)
    )
    if watermarks.imported_up_to is not None:
        in_lookback = F.col("log_timestamp") >= from_micros(
            watermarks.imported_up_to - LOOKBACK_MICROS
        )
        rows = rows.unionByName(table.read_kind(IMPORTED).filter(in_lookback))
    return (
        with_json_fields(rows, "metadata", {"event_key": "string"})
        .select("pipeline_name", "event_key")
        .distinct()
    )


def _watermark_predicate(
    job: str, time_col: str, watermarks: Mapping[str, int | None]
) -> Column:
    """Build a predicate matching each job's rows at or after its watermark, or all its rows if the watermark is None.

    Jobs are grouped and each group uses its earliest watermark, so some earlier rows may also match. The predicate
    uses literals so that it can be pushed down to the scan.
    """
    sorted_jobs = sorted(
        (key for key, watermark in watermarks.items() if watermark is not None),
        key=watermarks.get,
    )
    group_size = math.ceil(len(sorted_jobs) / _PUSHED_MARKS) or 1
    groups = (
        sorted_jobs[start : start + group_size]
        for start in range(0, len(sorted_jobs), group_size)
    )
    predicates = (
        F.col(job).isin(group) & (F.col(time_col) >= from_micros(watermarks[group[0]]))
        for group in groups
    )
    return reduce(
        or_,
        predicates,
        F.col(job).isin(
            [key for key, watermark in watermarks.items() if watermark is None]
        ),
    )


def _deduplicate_by_event_key(summaries: DataFrame) -> DataFrame:
    """Keep the earliest-ending flow per event key. Tables with the same name in different schemas share a key."""
    earliest_flow = F.min_by(
        F.struct(*summaries.columns), F.struct("end_time", "flow_name")
    )
    return (
        summaries.groupBy("event_key")
        .agg(earliest_flow.alias("first"))
        .select("first.*")
    )


def _summaries_to_audit_rows(summaries: DataFrame, environment: str) -> DataFrame:
    metadata = to_json_object(
        "event_key",
        F.col("end_time").alias("event_timestamp"),
        "update_id",
        "pipeline_id",
        F.col("expectations").alias("expectations_summary"),
    )
    return summaries.withColumns(
        {
            "log_timestamp": F.col("end_time"),
            "environment": F.lit(environment),
            "pipeline_name": format_job_name(F.col("pipeline_id")),
            "error_message": F.when(
                F.col("status") == FAILED, F.col("last_message")
            ).otherwise(""),
            "metadata": metadata,
        }
    )


def run_capture_watermark(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Read the audit log and return the latest captured event timestamp for each job."""
    return capture_watermark(
        open_tables(spark, location, settings).for_parsing("audit_logs")
    )


def run_telemetry_capture(
    spark: SparkSession,
    archive_path: str,
    settings: Settings = DEFAULT_SETTINGS,
    job_ids: Sequence[str] | None = None,
    replace_views: bool = False,
) -> DataFrame:
    """Capture an archived event log into an audit table seeded from the archived run log.

    The table is stored in the configured warehouse, or in a temporary location if none is set. Returns the appended
    rows.
    """
    archive = Archive(spark, archive_path)
    table = Warehouse.of(spark, settings)["audit_logs"]
    table.create(starting_from=archive.read("audit_logs"))
    audit = AuditLog(table, settings.environment)
    appended_df = capture_flows(
        archive.read_spread("flow_events"), audit, job_ids, replace_views
    )
    return appended_df.select(
        F.get_json_object("metadata", "$.event_key").alias("event_key"), "*"
    )
