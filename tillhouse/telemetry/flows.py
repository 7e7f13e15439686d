"""Queries over the event log. A flow is the build of one table in one update of a job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.json_text import to_json_object
from tillhouse.functions.numbers import percent, total, whole_number
from tillhouse.functions.times import utc_date
from tillhouse.operators.graphs import shortest_paths
from tillhouse.operators.latest import latest_per_key
from tillhouse.operators.payloads import with_json_fields
from tillhouse.plans.model import open_tables
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.telemetry.audit import (
    FAILED,
    SUCCESS,
    UNKNOWN_USER,
    format_error_message,
)
from tillhouse.warehouse import Warehouse

# Naming conventions in the logs: the job name prefix, the number of job id characters that follow it, the flow name
# for events with no associated table, and the placeholder for a missing update id in an event key.
JOB_PREFIX = "dlt_pipeline"
JOB_ID_LENGTH = 8
PLACEHOLDER_FLOW = "pipelines.flowTimeMetrics.missingFlowName"
MISSING_UPDATE_ID = "None"

_ERROR_FIELDS = {"error": "struct<message: string, trace: string>"}
_FLOW_DEFINITION_FIELDS = {
    "flow_definition": "struct<output_dataset: string, input_datasets: array<string>>"
}
_FLOW_PROGRESS_FIELDS = {"flow_progress": """struct<
        status: string, metrics: struct<num_output_rows: string>, data_quality: struct<expectations: string>
    >"""}
_EXPECTATIONS_SCHEMA = (
    "array<struct<name: string, passed_records: bigint, failed_records: bigint>>"
)


def format_job_name(pipeline_id: Column) -> Column:
    """Return the `pipeline_name` used for a job's flows in the audit log."""
    return F.concat(F.lit(f"{JOB_PREFIX}_"), F.substring(pipeline_id, 1, JOB_ID_LENGTH))


def step_name(flow_name: Column | str) -> Column:
    """Strip the catalog and schema from a qualified flow name."""
    return F.substring_index(flow_name, ".", -1)


def flow_summary(events: DataFrame) -> DataFrame:
    """Return one row per flow with its status, row count, duration, latest message and latest data quality results.

    A flow is marked as failed if any event reports a failure in its status or message. A flow that is still running
    counts as a success. `event_key` identifies the flow in the audit log.
    """
    progress_events = with_json_fields(
        _filter_progress_events(events),
        "details",
        _FLOW_PROGRESS_FIELDS | _ERROR_FIELDS,
    ).select(
        "origin.*",
        "event_timestamp",
        "event_id",
        "flow_progress.status",
        F.coalesce("error.message", "message", F.lit("")).alias("text"),
        whole_number("flow_progress.metrics.num_output_rows", "bigint").alias(
            "output_rows"
        ),
        # With an array schema, from_json also parses a single object as a one-element array.
        F.from_json(
            "flow_progress.data_quality.expectations", _EXPECTATIONS_SCHEMA
        ).alias("expectations"),
    )
    sort_key = "struct(event_timestamp, event_id)"
    flows = progress_events.groupBy("pipeline_id", "update_id", "flow_name").agg(
        F.expr("min(event_timestamp) AS start_time"),
        F.expr("max(event_timestamp) AS end_time"),
        F.expr(
            "bool_or(status = 'FAILED' OR contains(text, 'FAILED') OR contains(text, 'Failed')) AS has_failed"
        ),
        F.expr("coalesce(max(output_rows), 0) AS records_processed"),
        F.expr(f"max_by(text, {sort_key}) AS last_message"),
        F.expr(
            f"max_by(expectations, {sort_key}) FILTER (WHERE array_size(expectations) > 0) AS expectations"
        ),
    )
    step = step_name("flow_name")
    natural_key = F.concat_ws(
        "|", "pipeline_id", F.coalesce("update_id", F.lit(MISSING_UPDATE_ID)), step
    )
    return flows.select(
        "pipeline_id",
        "update_id",
        "flow_name",
        step.alias("step_name"),
        "end_time",
        F.when(F.col("has_failed"), FAILED).otherwise(SUCCESS).alias("status"),
        "records_processed",
        F.expr(
            "round((unix_millis(end_time) - unix_millis(start_time)) / 1000, 2) AS execution_time_seconds"
        ),
        "last_message",
        F.expr("coalesce(expectations, array()) AS expectations"),
        F.sha2(natural_key, 256).alias("event_key"),
    )


def expectation_drop_rates(summaries: DataFrame) -> DataFrame:
    """Return the percentage of rows dropped by each quality rule per day and table, from each flow's final results."""
    rule_results = summaries.select(
        utc_date("end_time").alias("run_date"), "step_name", F.inline("expectations")
    )
    passed = total("passed_records")
    failed = total("failed_records")
    return rule_results.groupBy(
        "run_date", "step_name", F.col("name").alias("rule_name")
    ).agg(
        F.count("*").alias("report_count"),
        passed.alias("passed_records"),
        failed.alias("failed_records"),
        percent(failed, passed + failed).alias("drop_rate_pct"),
    )


def build_failure_rows(events: DataFrame, environment: str) -> DataFrame:
    """Build a FAILED audit row for each event that contains an error, with the event id in its metadata."""
    errors = with_json_fields(events, "details", _ERROR_FIELDS).filter(
        "error.message IS NOT NULL"
    )
    return errors.select(
        F.col("event_timestamp").alias("log_timestamp"),
        F.lit(environment).alias("environment"),
        format_job_name(F.coalesce("origin.pipeline_id", F.lit(""))).alias(
            "pipeline_name"
        ),
        step_name(F.coalesce("origin.flow_name", F.lit(""))).alias("step_name"),
        F.lit(FAILED).alias("status"),
        F.lit(0).cast("bigint").alias("records_processed"),
        F.lit(0.0).alias("execution_time_seconds"),
        format_error_message(F.col("error.message"), F.col("error.trace")).alias(
            "error_message"
        ),
        to_json_object("event_id", F.lit(UNKNOWN_USER).alias("user")).alias("metadata"),
    )


def find_stale_captures(summaries: DataFrame, audit_rows: DataFrame) -> DataFrame:
    """Return flows with events after their last capture, with both the captured and the current results.

    A running flow is captured as a success and never updated, so a later failure would go undetected.
    Flows that share an event key are excluded because their single audit row cannot be attributed to one of them.
    """
    job_rows = audit_rows.filter(F.col("pipeline_name").startswith(JOB_PREFIX))
    captures = with_json_fields(
        job_rows, "metadata", {"event_key": "string", "event_timestamp": "timestamp"}
    ).selectExpr(
        "event_key",
        "event_timestamp AS captured_up_to",
        "status AS captured_status",
        "records_processed AS captured_records",
    )
    latest_captures = latest_per_key(captures, ["event_key"], ["captured_up_to"])
    flow_struct = F.struct(
        "pipeline_id",
        "update_id",
        "flow_name",
        "end_time",
        "status",
        "records_processed",
    )
    flows_by_key = summaries.groupBy("event_key").agg(
        F.max(flow_struct).alias("flow"), F.count("*").alias("flows")
    )
    unambiguous_flows = flows_by_key.filter("flows = 1").select("event_key", "flow.*")
    return unambiguous_flows.join(latest_captures, "event_key").filter(
        "end_time > captured_up_to"
    )


def dataset_lineage(events: DataFrame) -> DataFrame:
    """Return all direct and transitive table dependencies across jobs, with the minimum `hops` for each pair."""
    definitions = with_json_fields(
        events.filter("event_type = 'flow_definition'"),
        "details",
        _FLOW_DEFINITION_FIELDS,
    )
    edges = definitions.select(
        F.explode("flow_definition.input_datasets"), "flow_definition.output_dataset"
    )
    return shortest_paths(edges).toDF("upstream_dataset", "downstream_dataset", "hops")


def _filter_progress_events(events: DataFrame) -> DataFrame:
    progress_events = events.filter(
        "event_type = 'flow_progress' AND origin.pipeline_id IS NOT NULL"
    )
    return progress_events.filter(F.col("origin.flow_name") != PLACEHOLDER_FLOW)


def run_flow_summary(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per table and update with its status, row count, duration and data quality results."""
    return flow_summary(
        open_tables(spark, location, settings).for_parsing("flow_events")
    )


def run_expectation_drop_rates(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the daily drop rate of each quality rule, based on the results in the event log."""
    return expectation_drop_rates(run_flow_summary(spark, location, settings))


def run_stale_captures(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return flows that were captured in the audit log before they finished."""
    tables = open_tables(spark, location, settings)
    return find_stale_captures(
        flow_summary(tables.for_parsing("flow_events")), tables["audit_logs"]
    )


def run_dataset_lineage(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each table's direct and transitive downstream tables for failure impact analysis."""
    return dataset_lineage(open_tables(spark, location, settings)["flow_events"])


def run_audit_failure_rows(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Append errors from the event log to a new audit table and return its rows with their event ids."""
    table = Warehouse.scratch(spark)["audit_logs"]
    table.append(
        build_failure_rows(
            open_tables(spark, location, settings).for_parsing("flow_events"),
            settings.environment,
        )
    )
    event_id = (
        F.get_json_object("metadata", "$.event_id").cast("bigint").alias("event_id")
    )
    return table.read().select(event_id, "*").drop("execution_time_seconds", "metadata")
