"""The daily job: refresh the warehouse, then capture telemetry even if the refresh fails."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.stacking import union_with_label
from tillhouse.plans.refresh import refresh_all, refresh_job_id
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.archive import Archive
from tillhouse.sources.feeds import Feeds
from tillhouse.telemetry.audit import CAPTURED, AuditLog
from tillhouse.telemetry.capture import WORKFLOW_NAME, capture_flows
from tillhouse.telemetry.flows import format_job_name
from tillhouse.warehouse import LAYERS, Warehouse


def daily_workflow(
    feeds: Feeds,
    warehouse: Warehouse,
    settings: Settings = DEFAULT_SETTINGS,
    other_events: DataFrame | None = None,
) -> None:
    """Run the daily job for one environment. Failures propagate only after telemetry has been captured.

    `other_events` is an optional event log from other jobs, captured together with the refresh events.
    """
    audit = AuditLog(warehouse["audit_logs"], settings.environment)
    try:
        with audit.step(WORKFLOW_NAME, "refresh_layers"):
            refresh_all(feeds, warehouse, settings)
    finally:
        events = warehouse.read("flow_events")
        capture_flows(
            events if other_events is None else events.unionByName(other_events), audit
        )


def warehouse_contents(warehouse: Warehouse) -> DataFrame:
    """Return the row count of each bronze, silver and gold table, excluding supporting tables."""

    def count_layer_rows(layer: str) -> DataFrame:
        names = (name for name, spec in LAYERS[layer].items() if not spec.supporting)
        return union_with_label(
            "table_name",
            {
                name: warehouse.read(name).selectExpr("count(*) AS row_count")
                for name in names
            },
        )

    return union_with_label(
        "layer",
        {layer: count_layer_rows(layer) for layer in ("bronze", "silver", "gold")},
    )


def run_daily_workflow(
    spark: SparkSession, archive_path: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the daily job on archived feeds and logs, and return the resulting row count of each table.

    Tables are written to the location in the settings, or to a scratch warehouse if none is set. A final row counts
    the flows captured from the archived event log.
    """
    archive = Archive(spark, archive_path)
    warehouse = Warehouse.of(spark, settings)
    audit_table = warehouse["audit_logs"]
    audit_table.create(starting_from=archive.read("audit_logs"))
    daily_workflow(
        archive, warehouse, settings, other_events=archive.read_spread("flow_events")
    )
    refresh_job_name = format_job_name(F.lit(refresh_job_id(warehouse)))
    captured_flows = audit_table.read_kind(CAPTURED).filter(
        F.col("pipeline_name") != refresh_job_name
    )
    return warehouse_contents(warehouse).union(
        captured_flows.selectExpr("'audit'", "'telemetry_capture'", "count(*)")
    )
