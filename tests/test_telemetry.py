from __future__ import annotations

import json
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests import awkward
from tests.building import (
    utc_datetime,
    audit_row,
    collect_row_counts,
    append_to_archive,
    flow_event,
    create_df,
    collect_rows,
    get_query_plan,
    flow_progress_details,
)
from tillhouse.sources.archive import Archive
from tillhouse.sources.tables import SnapshotTable, StreamTable
from tillhouse.telemetry import capture, health, views
from tillhouse.telemetry.audit import (
    CAPTURED,
    IMPORTED,
    LOGGED,
    MAX_TRACE_LENGTH,
    TRACE_SEPARATOR,
    AuditLog,
    AuditTable,
)
from tillhouse.telemetry.capture import capture_flows
from tillhouse.telemetry.flows import flow_summary
from tillhouse.telemetry.steps import run_step, time_query


@pytest.fixture
def audit(spark, tmp_path) -> AuditLog:
    return AuditLog(AuditTable(spark, tmp_path / "audit" / "audit_logs"), "staging")


def test_audit_table_has_nine_columns_and_is_partitioned_by_environment_and_status(
    audit,
):
    audit.table.create()
    assert len(audit.table.read().columns) == 9 and audit.table.read().isEmpty()
    audit.log("job", "step", "warning", ticket=7, user="ann")
    assert collect_rows(audit.table.read().drop("log_timestamp")) == [
        (
            "staging",
            "job",
            "step",
            "WARNING",
            0,
            0.0,
            "",
            '{"ticket": 7, "user": "ann"}',
        )
    ]
    assert list(
        Path(str(audit.table.folder)).glob(
            "*/environment=staging/status=WARNING/*.parquet"
        )
    )


def test_null_in_required_column_fails_entire_append(spark, audit):
    df = create_df(
        spark,
        "audit_logs",
        [audit_row("2024-01-01"), audit_row("2024-01-01", step=None)],
    ).repartition(2)
    with pytest.raises(Exception, match="must have a step_name"):
        audit.table.append(df)
    assert audit.table.read().isEmpty()


def test_existing_log_import_is_idempotent_and_preserves_rows(spark, audit):
    for _ in range(2):
        audit.table.create(
            starting_from=create_df(spark, "audit_logs", awkward.AUDIT_ROWS)
        )
    assert collect_row_counts(audit.table.read()) == collect_row_counts(
        awkward.AUDIT_ROWS
    )


def test_run_step_logs_row_count_only_when_requested_and_minus_one_for_streams(
    spark, tmp_path, audit, awkward_archive
):
    def build_batch():
        return spark.range(3)

    def stream_regions():
        return Archive(spark, awkward_archive).stream("regions")

    assert (
        run_step(
            audit,
            "job",
            "counted",
            build_batch,
            SnapshotTable(spark, tmp_path / "a"),
            True,
        ).count()
        == 3
    )
    assert (
        run_step(
            audit, "job", "uncounted", build_batch, SnapshotTable(spark, tmp_path / "b")
        ).count()
        == 3
    )
    assert (
        run_step(
            audit,
            "job",
            "stream",
            stream_regions,
            StreamTable(spark, tmp_path / "c"),
            True,
        ).count()
        == 5
    )
    assert collect_rows(
        audit.table.read().orderBy("log_timestamp"),
        "step_name",
        "status",
        "records_processed",
    ) == [
        ("counted", "STARTED", 0),
        ("counted", "SUCCESS", 3),
        ("uncounted", "STARTED", 0),
        ("uncounted", "SUCCESS", 0),
        ("stream", "STARTED", 0),
        ("stream", "SUCCESS", -1),
    ]


def test_step_decorator_logs_failure_with_truncated_traceback_and_reraises(audit):
    long_message = "made-up fault " * 500

    @audit.step("job", "step")
    def fail():
        raise ValueError(long_message)

    with pytest.raises(ValueError):
        fail()
    failures_df = audit.table.read().filter("status = 'FAILED'")
    ((error, seconds),) = collect_rows(
        failures_df, "error_message", "execution_time_seconds"
    )
    message, trace = error.split(TRACE_SEPARATOR)
    assert (
        message == long_message
        and trace.startswith("Traceback")
        and len(trace) == MAX_TRACE_LENGTH
        and seconds > 0
    )


def test_timed_query_appears_in_throughput_report(spark, audit):
    row_count, seconds = time_query(
        audit, "probe", lambda: spark.sql("SELECT * FROM range(1000)")
    )
    ((name, rate),) = collect_rows(
        health.benchmark_throughput(audit.table.read()),
        "query_name",
        "records_per_second",
    )
    assert (name, row_count, rate) == (
        "probe",
        1000,
        pytest.approx(1000 / seconds, abs=0.01),
    )


def test_flow_summary_keeps_max_count_last_message_and_last_non_empty_expectations(
    spark,
):
    (summary,) = flow_summary(
        create_df(spark, "flow_events", awkward.FLOW_EVENTS[:3])
    ).collect()
    assert (summary.step_name, summary.status, summary.last_message) == (
        "orders",
        "SUCCESS",
        "",
    )
    assert (
        summary.records_processed,
        summary.execution_time_seconds,
        len(summary.expectations),
    ) == (12, 1.01, 2)


def test_capture_resumes_without_duplicating_flows(spark, audit):
    events = [
        flow_event(1, "2023-01-01", flow_progress_details(rows=1), job="idle-job"),
        flow_event(2, "2024-03-01", flow_progress_details(rows=2)),
        flow_event(
            3, "2024-03-01", flow_progress_details(rows=3), flow="ended.together"
        ),
        flow_event(
            4,
            "2024-03-02",
            flow_progress_details("FAILED", rows=4),
            update="u2",
            text="broke",
        ),
    ]

    def run_capture(event_count: int, **options):
        return capture_flows(
            create_df(spark, "flow_events", events[:event_count]), audit, **options
        )

    audit.table.create(
        starting_from=create_df(spark, "audit_logs", [audit_row("2024-01-01")])
    )
    assert collect_rows(run_capture(2, job_ids=["idle-job"]), "records_processed") == [
        (1,)
    ]
    assert collect_rows(run_capture(2), "records_processed") == [(2,)]
    appended_df = run_capture(4).orderBy("log_timestamp")
    assert collect_rows(appended_df, "environment", "status", "error_message") == [
        ("staging", "SUCCESS", ""),
        ("staging", "FAILED", "broke"),
    ]
    assert utc_datetime(
        json.loads(appended_df.first().metadata)["event_timestamp"]
    ) == utc_datetime("2024-03-01")
    assert run_capture(4, replace_views=True).isEmpty()

    assert [
        audit.table.read_kind(kind).count() for kind in (IMPORTED, CAPTURED, LOGGED)
    ] == [1, 4, 8]
    assert collect_rows(spark.table(views.ERROR_VIEW), "error_message") == [("broke",)]


def test_failed_capture_logs_failure_and_appends_no_flows(spark, audit):
    events_df = create_df(spark, "flow_events", awkward.FLOW_EVENTS)
    failing_df = events_df.withColumn(
        "details", F.expr("if(event_id = 4, raise_error('made-up fault'), details)")
    )
    with pytest.raises(Exception, match="made-up fault"):
        capture_flows(failing_df, audit)
    logged_steps = collect_row_counts(audit.table.read(), "step_name", "status")
    assert logged_steps == collect_row_counts(
        [("capture_flows", "STARTED"), ("capture_flows", "FAILED")]
    )


def test_capture_logs_failure_when_view_creation_fails(spark, audit, monkeypatch):
    monkeypatch.setitem(
        views.VIEWS, views.ERROR_VIEW, "SELECT no_such_column FROM {audit_log}"
    )
    with pytest.raises(Exception, match="no_such_column"):
        capture_flows(create_df(spark, "flow_events", []), audit, replace_views=True)
    assert collect_row_counts(audit.table.read(), "status") == collect_row_counts(
        [("STARTED",), ("FAILED",)]
    )


def test_watermark_filter_is_pushed_down_without_skipping_jobs(
    spark, tmp_path, audit, monkeypatch
):
    def append_and_capture(job_days: list[tuple[str, int]]) -> list[int]:
        events = [
            flow_event(
                n,
                f"2024-03-{n:02}",
                flow_progress_details(rows=n),
                update=str(n),
                job=job,
            )
            for job, n in job_days
        ]
        append_to_archive(tmp_path, "flow_events", events)
        appended_df = capture_flows(Archive(spark, tmp_path).read("flow_events"), audit)
        return sorted(row.records_processed for row in appended_df.collect())

    assert append_and_capture([("a", 10), ("b", 20)]) == [10, 20]
    summary_inputs = []
    monkeypatch.setattr(capture, "_PUSHED_MARKS", 1)
    monkeypatch.setattr(
        capture,
        "flow_summary",
        lambda df: summary_inputs.append(df) or flow_summary(df),
    )
    assert append_and_capture(
        [("a", 9), ("a", 11), ("b", 19), ("b", 21), ("unmarked", 1)]
    ) == [1, 11, 21]
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(event_timestamp",
        get_query_plan(summary_inputs[0]),
    )


def test_recent_errors_can_skip_empty_messages(spark):
    rows = [
        audit_row("2024-01-03"),
        audit_row("2024-01-02", "WARNING", error="slow"),
        audit_row("2024-01-01", "FAILED", error=None),
    ]
    audit_df = create_df(spark, "audit_logs", rows)
    assert collect_rows(health.recent_errors(audit_df, limit=2), "error_message") == [
        ("",),
        ("slow",),
    ]
    assert collect_rows(
        health.recent_errors(audit_df, skip_empty_messages=True), "error_message"
    ) == [("slow",), (None,)]
