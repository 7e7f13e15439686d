"""The audit log: one append-only table in which every job records its starts, outcomes and failures."""

from __future__ import annotations

import json
import time
import traceback
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.json_text import with_default_field
from tillhouse.sources import schemas
from tillhouse.sources.files import StoragePath
from tillhouse.sources.literal import create_literal_df
from tillhouse.sources.tables import BATCH_COLUMN, LogTable

STARTED = "STARTED"
SUCCESS = "SUCCESS"
FAILED = "FAILED"
BENCHMARK = "BENCHMARK"
SUCCESS_STATUSES = ("SUCCESS", "COMPLETED")

# Batch label prefixes that identify the source of each append.
IMPORTED = "imported"
CAPTURED = "captured"
LOGGED = "logged"

REQUIRED_COLUMNS = (
    "log_timestamp",
    "environment",
    "pipeline_name",
    "step_name",
    "status",
    "records_processed",
)

COLUMN_COMMENTS = {
    "log_timestamp": "When the row was logged or, for a captured flow, when the flow ended.",
    "environment": "The deployment that the job ran in.",
    "pipeline_name": "The job.",
    "step_name": "The step of the job, or the table that it built.",
    "status": "STARTED, an outcome such as SUCCESS or FAILED, or BENCHMARK for a timed query.",
    "records_processed": "The rows written; 0 if they weren't counted, and -1 for a stream.",
    "execution_time_seconds": "How long the step took.",
    "error_message": "The cause of a failure with the start of its trace; empty otherwise.",
    "metadata": "A JSON object with the user and any further details.",
}

# Errors are stored as the message, this separator and the stack trace truncated to MAX_TRACE_LENGTH characters.
TRACE_SEPARATOR = " | Full Trace: "
MAX_TRACE_LENGTH = 3000

UNKNOWN_USER = "system"


class AuditTable(LogTable):
    """An append-only table of nine columns, partitioned by environment and status. A failed write raises an error."""

    def __init__(self, spark: SparkSession, path: object) -> None:
        super().__init__(spark, path, partition_by=("environment", "status"))

    def create(self, starting_from: DataFrame | None = None) -> None:
        """Create the audit layer and table if they do not exist, and import the `starting_from` log if given."""
        self.declare(StructType.fromDDL(schemas.to_ddl(schemas.AUDIT_FIELDS)))
        if starting_from is not None:
            self.append(starting_from, IMPORTED)

    def append(self, df: DataFrame, label: object | None = None) -> None:
        """Append rows atomically. A null in any required column fails the whole write."""
        validated_exprs = (
            _required_column_expr(name) if name in REQUIRED_COLUMNS else name
            for name in schemas.AUDIT_FIELDS
        )
        super().append(
            df.selectExpr(*validated_exprs),
            generate_label(LOGGED) if label is None else label,
        )

    def _read(self, directory: StoragePath) -> DataFrame:
        # Spark stores empty partition values as null. Nulls are rejected on write, so these were empty strings.
        return super()._read(directory).fillna("", list(self.partition_by))

    def read_kind(self, kind: str) -> DataFrame:
        """Return the rows `IMPORTED` from an earlier log, `CAPTURED` from an event log or `LOGGED` by a job."""
        return (
            self.read_labelled()
            .filter(F.col(BATCH_COLUMN).startswith(kind))
            .drop(BATCH_COLUMN)
        )


@dataclass
class StepRun:
    """Yielded to the body of an audited step, which can set the number of records it processed."""

    records: int = 0


class AuditLog:
    """Writes audit rows for the jobs in one environment."""

    def __init__(self, table: AuditTable, environment: str = "dev") -> None:
        self.table = table
        self.environment = environment

    def log(
        self,
        pipeline: str,
        step: str,
        status: str,
        records: int = 0,
        seconds: float = 0.0,
        error: str = "",
        **details,
    ) -> None:
        """Append one row with the current timestamp and user. Extra keyword arguments are stored as metadata."""
        spark = self.table.spark
        metadata = json.dumps(
            {"user": spark.sparkContext.sparkUser()} | details,
            sort_keys=True,
            default=str,
        )
        row = (
            datetime.now(UTC),
            self.environment,
            pipeline,
            step,
            status.upper(),
            records,
            seconds,
            error,
            metadata,
        )
        self.table.append(create_literal_df(spark, [row], schemas.AUDIT_FIELDS))

    @contextmanager
    def step(self, pipeline: str, step: str, **details) -> Iterator[StepRun]:
        """Log STARTED, run the body, then log SUCCESS or FAILED with its duration. Exceptions are re-raised.

        Use as a context manager (`with audit.step(...)`) or as a decorator (`@audit.step(...)`).
        """
        self.log(pipeline, step, STARTED, **details)
        run, start_time = StepRun(), time.monotonic()
        try:
            yield run
        except Exception as error:
            error_message = (
                f"{error}{TRACE_SEPARATOR}{traceback.format_exc()[:MAX_TRACE_LENGTH]}"
            )
            self.log(
                pipeline,
                step,
                FAILED,
                0,
                time.monotonic() - start_time,
                error_message,
                **details,
            )
            raise
        self.log(
            pipeline,
            step,
            SUCCESS,
            run.records,
            time.monotonic() - start_time,
            **details,
        )


def generate_label(kind: str) -> str:
    return f"{kind}-{uuid.uuid4().hex}"


def build_audit_rows(requests: DataFrame) -> DataFrame:
    """Convert log requests to the row format of `AuditLog.log` for a single bulk append."""
    return requests.fillna(
        {"execution_time_seconds": 0.0, "error_message": ""}
    ).withColumns(
        {
            "status": F.upper("status"),
            "metadata": with_default_field("metadata", "user", UNKNOWN_USER),
        }
    )


def format_error_message(message: Column, trace: Column) -> Column:
    """Build the `error_message` column from a message and its truncated stack trace."""
    return F.concat_ws(
        "", message, F.lit(TRACE_SEPARATOR), F.substring(trace, 1, MAX_TRACE_LENGTH)
    )


def _required_column_expr(col_name: str) -> str:
    return f"coalesce({col_name}, raise_error('an audit row must have a {col_name}')) AS {col_name}"
