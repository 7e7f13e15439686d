"""Spark session configuration tuned for these jobs. Results are the same in any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even when doing so adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has column statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Avoid a sort when writing to only a few partitions, such as accepted and rejected orders.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # An isolated session has its own class loader, so every stream would recompile its generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # A refresh generates more classes than the default cache size of 100, so each would be evicted before reuse.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Otherwise the first `lower` or `upper` call in each JVM spends many seconds building ICU's case tables.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tillhouse", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Set the master, memory and shuffle partitions via `options` or `spark-submit`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SPARK_CONF, **(options or {})})
        .getOrCreate()
    )
