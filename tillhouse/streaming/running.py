"""Helpers for awaiting the termination of streaming queries."""

from __future__ import annotations

from collections import Counter

from pyspark.sql.streaming import StreamingQuery

_POLL_SECONDS = 5


def await_queries(*queries: StreamingQuery) -> None:
    """Wait until all queries have stopped. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in active_queries:
            query.stop()


def await_observed_metrics(query: StreamingQuery, observation_name: str) -> Counter:
    """Wait for a query to terminate and return the named observation's metrics, summed over all batches."""
    metrics_by_batch = {}
    try:
        terminated = False
        # recentProgress retains only the latest batches, so poll it while the query runs.
        while not terminated:
            terminated = query.awaitTermination(_POLL_SECONDS)
            for progress in query.recentProgress:
                if observation_name in progress.observedMetrics:
                    metrics_by_batch.setdefault(
                        progress.batchId,
                        progress.observedMetrics[observation_name].asDict(),
                    )
    finally:
        query.stop()
    return sum(map(Counter, metrics_by_batch.values()), Counter())
