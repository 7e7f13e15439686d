"""Health and error SQL views over the audit log, for ad hoc queries by operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.json_text import is_single_json_value
from tillhouse.plans.model import open_tables
from tillhouse.settings import DEFAULT_SETTINGS, Settings

HEALTH_VIEW = "vw_pipeline_health_summary"
ERROR_VIEW = "vw_active_error_tracebacks"

# Run statistics per step. Unfinished runs are excluded from the success rate.
_STEP_HEALTH_SQL = """
    SELECT environment, pipeline_name, step_name,
           count(*) AS total_log_entries,
           count_if(status IN ('SUCCESS', 'COMPLETED')) AS successful_runs,
           count_if(status = 'FAILED') AS failed_runs,
           round(try_divide(100 * successful_runs, successful_runs + failed_runs), 2) AS success_rate_pct,
           sum(records_processed) AS total_records_processed,
           round(round(avg(execution_time_seconds), 9), 2) AS avg_duration_seconds,
           max(log_timestamp) AS last_execution_utc
    FROM {audit_log}
    GROUP BY environment, pipeline_name, step_name
"""

# All failures with their full tracebacks. `user_id` is extracted only when the metadata is exactly one JSON value.
_FAILURES_SQL = """
    SELECT log_timestamp AS failure_time_utc, environment, pipeline_name, step_name, error_message,
           if({metadata_is_whole}, get_json_object(metadata, '$.user'), NULL) AS user_id,
           metadata
    FROM {audit_log}
    WHERE status = 'FAILED'
    ORDER BY failure_time_utc DESC
"""

VIEWS = {HEALTH_VIEW: _STEP_HEALTH_SQL, ERROR_VIEW: _FAILURES_SQL}


def replace_views(
    spark: SparkSession, audit_log: str, schema: str | None = None
) -> None:
    """Create or replace both views over the table or view `audit_log`, in `schema` if given or as temporary views."""
    for name, sql_template in VIEWS.items():
        view_clause = f"VIEW {schema}.{name}" if schema else f"TEMPORARY VIEW {name}"
        query = sql_template.format(
            audit_log=audit_log, metadata_is_whole=is_single_json_value("metadata")
        )
        spark.sql(f"CREATE OR REPLACE {view_clause} AS {query}")


def replace_session_views(audit_df: DataFrame) -> None:
    """Create or replace both views as temporary views over `audit_df`."""
    audit_df.createOrReplaceTempView("vw_audit_rows")
    replace_views(audit_df.sparkSession, "vw_audit_rows")


def run_health_summary(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return run statistics per step from the health view."""
    replace_session_views(open_tables(spark, location, settings)["audit_logs"])
    return spark.table(HEALTH_VIEW)


def run_error_tracebacks(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return all step failures from the error view, newest first."""
    replace_session_views(open_tables(spark, location, settings)["audit_logs"])
    return spark.table(ERROR_VIEW)
