"""Write tables with their quality rules applied, collecting metrics during the write to avoid a second scan."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Observation

from tillhouse.operators.quality import (
    VALID_COUNT,
    passes_rules,
    rule_results,
    rule_metrics,
)
from tillhouse.settings import Rules
from tillhouse.sources.literal import empty_like
from tillhouse.sources.tables import BatchedStream, LogTable, SnapshotTable, StreamTable
from tillhouse.streaming.running import await_queries, await_observed_metrics
from tillhouse.telemetry.events import FlowMetrics

_OBSERVATION_NAME = "tallies"


def write_table(
    source: DataFrame | BatchedStream,
    table: SnapshotTable | StreamTable | LogTable,
    rules: Rules | None = None,
) -> FlowMetrics:
    """Write the rows that pass all quality rules and return the write metrics.

    A streaming source appends all available rows to the table. A batch source overwrites it.
    """
    rules, metrics = rules or {}, Counter()

    def write_valid_rows(
        batch: DataFrame, writer: Callable[[DataFrame], object]
    ) -> None:
        observation = Observation()
        writer(
            batch.observe(observation, *rule_metrics(rules)).filter(passes_rules(rules))
        )
        metrics.update(observation.get)

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        if not table.holds(batch_id):
            write_valid_rows(
                source.rows_of(batch), partial(table.append, label=batch_id)
            )

    if isinstance(source, BatchedStream):
        await_queries(table.feed(source.stream, append_batch))
        if not table.exists():
            table.declare(source.rows_of(empty_like(source.stream)).schema)
    elif source.isStreaming:
        valid_rows = source.observe(_OBSERVATION_NAME, *rule_metrics(rules)).filter(
            passes_rules(rules)
        )
        metrics.update(
            await_observed_metrics(table.append_stream(valid_rows), _OBSERVATION_NAME)
        )
    else:
        write_valid_rows(source, table.replace)
    return FlowMetrics(metrics[VALID_COUNT], rule_results(metrics, rules))
