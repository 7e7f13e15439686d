"""The event log written during a refresh, recording each table's inputs and build outcome."""

from __future__ import annotations

import json
import time
import traceback
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import count

from tillhouse.sources import schemas
from tillhouse.sources.literal import create_literal_df
from tillhouse.sources.tables import LogTable


@dataclass(frozen=True)
class FlowMetrics:
    """The output row count and data quality results of a flow (the build of one table)."""

    rows: int
    expectations: Sequence[dict] = ()


def job_id(name: str) -> str:
    """Return a deterministic UUID for the given job name."""
    return str(uuid.uuid5(uuid.NAMESPACE_URL, name))


class UpdateEventLog:
    """Buffers the events of one job run from any thread. Each `with` block flushes them on exit, even on failure."""

    def __init__(self, table: LogTable, pipeline_id: str) -> None:
        self.table = table
        self._origin = {"pipeline_id": pipeline_id, "update_id": str(uuid.uuid4())}
        self._event_ids = count(time.time_ns())
        self._events: list[tuple] = []

    def __enter__(self) -> UpdateEventLog:
        return self

    def __exit__(self, *exc_info) -> None:
        events, self._events = self._events, []
        self.table.append(
            create_literal_df(self.table.spark, events, schemas.FLOW_EVENT_FIELDS)
        )

    def run_flow(
        self,
        dataset: str,
        inputs: Sequence[str],
        build_table: Callable[[], FlowMetrics],
    ) -> None:
        """Build one table and record its flow events. Exceptions are re-raised."""
        definition = {"output_dataset": dataset, "input_datasets": inputs}
        self._add(
            dataset, "flow_definition", "is defined", {"flow_definition": definition}
        )
        self._add(
            dataset,
            "flow_progress",
            "is starting",
            {"flow_progress": {"status": "STARTING"}},
        )
        try:
            metrics = build_table()
        except Exception as error:
            error_info = {"message": str(error), "trace": traceback.format_exc()}
            self._add(
                dataset,
                "flow_progress",
                "has failed",
                {"flow_progress": {"status": "FAILED"}, "error": error_info},
            )
            raise
        progress = {
            "status": "COMPLETED",
            "metrics": {"num_output_rows": metrics.rows},
            "data_quality": {"expectations": metrics.expectations},
        }
        self._add(dataset, "flow_progress", "is complete", {"flow_progress": progress})

    def _add(self, dataset: str, event_type: str, message: str, details: dict) -> None:
        origin = self._origin | {"flow_name": dataset}
        event = (
            next(self._event_ids),
            datetime.now(UTC),
            event_type,
            f"{dataset} {message}.",
            origin,
            json.dumps(details),
        )
        self._events.append(event)
