"""Ingestion checks: raw table sizes, source file profiles, arrival delays and offset gaps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import percent, total
from tillhouse.functions.times import utc_date
from tillhouse.operators.payloads import READABLE_COLUMN
from tillhouse.operators.sizing import estimate_task_count
from tillhouse.operators.stacking import union_with_label
from tillhouse.plans import bronze, silver
from tillhouse.plans.model import Tables, open_tables
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources import schemas
from tillhouse.sources.archive import EXPORT_TABLES, FEED_TABLES


def table_row_counts(tables: Tables) -> DataFrame:
    """Return the row count and latest load time per raw feed. Document collections use only their latest export."""

    def get_table_stats(df: DataFrame, timestamp_col: str) -> DataFrame:
        return df.selectExpr(
            "count(*) AS row_count", f"max({timestamp_col}) AS latest_ingested"
        )

    stats = {
        name: get_table_stats(tables[f"bronze_{feed}"], "ingested_at")
        for feed, name in FEED_TABLES.items()
    }
    for collection, name in EXPORT_TABLES.items():
        stats[name] = get_table_stats(
            bronze.get_latest_export(tables[f"{collection}_exports"]), "snapshot_at"
        )
    return union_with_label("table_name", stats)


def ingest_file_profile(raw_df: DataFrame) -> DataFrame:
    """Count the rows of a CSV feed per source file and load."""
    return raw_df.groupBy("source_file_name", "ingested_at").agg(
        F.count("*").alias("file_record_count")
    )


def redelivered_lines(raw_df: DataFrame, data_cols: Sequence[str]) -> DataFrame:
    """Count lines that duplicate an earlier delivery, per file and load, ordered by descending duplicate rate.

    Lines have no ID, so a file resent under a new name silently double-counts its sales. This report exposes such files.

    Almost all lines are unique, so they are repartitioned into bounded-size tasks before aggregation. Duplicates are
    pre-aggregated per file and input partition, so each line's window holds only one row per combination.
    """
    delivery_cols = ("ingested_at", "source_file_name")
    num_partitions = estimate_task_count(raw_df)
    lines = raw_df.select(*data_cols, *delivery_cols).withColumn(
        "_piece", F.spark_partition_id()
    )
    line_counts = (
        lines.repartition(num_partitions, *data_cols, "_piece")
        .groupBy(*lines.columns)
        .agg(F.count("*").alias("lines"))
    )
    # The hash doesn't change the window groups. It lets the sort distinguish most lines with one numeric comparison.
    hashed = line_counts.withColumn("_hash", F.xxhash64(*data_cols)).repartition(
        num_partitions, "_hash"
    )
    seen_before = (
        F.rank().over(Window.partitionBy("_hash", *data_cols).orderBy(*delivery_cols))
        > 1
    )
    file_counts = (
        hashed.withColumn("seen_before", seen_before)
        .groupBy("source_file_name", "ingested_at")
        .agg(
            F.expr("sum(lines) AS line_count"),
            F.expr("sum(if(seen_before, lines, 0)) AS redelivered_lines"),
        )
    )
    redelivered_pct = percent(F.col("redelivered_lines"), F.col("line_count"))
    return file_counts.withColumn("redelivered_pct", redelivered_pct).orderBy(
        F.desc("redelivered_pct")
    )


def arrival_delays(sales_by_channel: Mapping[str, DataFrame]) -> DataFrame:
    """Count dated line items by channel and arrival delay in days, with the cumulative percentage received.

    This shows how long late data keeps changing a day's totals. A negative delay indicates an incorrect POS clock.
    """
    delay = F.datediff(utc_date("ingested_at"), utc_date("order_date")).alias(
        "delay_days"
    )
    lines = union_with_label(
        "order_channel",
        {
            name: df.select(delay, "total_amount")
            for name, df in sales_by_channel.items()
        },
    )
    delays = lines.groupBy("order_channel", "delay_days").agg(
        F.count("*").alias("line_count"), total("total_amount").alias("revenue")
    )
    channel_window = Window.partitionBy("order_channel")
    arrived_pct = percent(
        F.sum("line_count").over(channel_window.orderBy("delay_days")),
        F.sum("line_count").over(channel_window),
    )
    return delays.filter("delay_days IS NOT NULL").withColumn(
        "arrived_pct", arrived_pct
    )


def message_offset_audit(messages: DataFrame, feed: str) -> DataFrame:
    """Summarize message volume, missing offsets and unreadable payloads per topic partition."""
    partition_stats = (
        bronze.with_payload(messages, feed)
        .groupBy("msg_partition")
        .agg(
            F.expr("count(*) AS message_count"),
            F.expr("min(msg_offset) AS first_offset"),
            F.expr("max(msg_offset) AS last_offset"),
            F.expr("count_if(msg_value IS NULL) AS null_payloads"),
            F.expr(
                f"count_if(msg_value IS NOT NULL AND NOT {READABLE_COLUMN}) AS corrupt_payloads"
            ),
            F.expr("coalesce(sum(octet_length(msg_value)), 0) AS payload_bytes"),
        )
    )
    return partition_stats.join(
        _count_offsets_with_successors(messages), "msg_partition"
    ).selectExpr(
        "msg_partition",
        "message_count",
        "first_offset",
        "last_offset",
        "last_offset - first_offset + 1 - message_count AS missing_offsets",
        "with_successors - message_count - 1 AS gap_count",
        "null_payloads",
        "corrupt_payloads",
        "payload_bytes",
    )


def _count_offsets_with_successors(messages: DataFrame) -> DataFrame:
    """Count the distinct values among the offsets and their successors (offset + 1), per topic partition.

    Each contiguous offset range adds exactly one value, the one after its end. Counting with bitmaps detects
    gaps without sorting a partition's messages in a single task.
    """
    offsets = messages.selectExpr(
        "msg_partition", "explode(array(msg_offset, msg_offset + 1)) AS value"
    )
    bucket_counts = offsets.groupBy(
        "msg_partition", F.bitmap_bucket_number("value")
    ).agg(
        F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position("value"))).alias(
            "values"
        )
    )
    return bucket_counts.groupBy("msg_partition").agg(
        F.sum("values").alias("with_successors")
    )


def run_table_row_counts(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the row count and freshness of every raw table."""
    return table_row_counts(open_tables(spark, location, settings))


def run_ingest_file_profile(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the number of POS line items per source file and load."""
    return ingest_file_profile(
        open_tables(spark, location, settings)["bronze_transactions"]
    )


def run_redelivered_lines(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the share of previously delivered lines in each POS file, to detect duplicate deliveries."""
    tables = open_tables(spark, location, settings)
    return redelivered_lines(
        tables["bronze_transactions"], schemas.CSV_COLUMNS["transactions"]
    )


def run_arrival_delays(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the delay in days between sale and ingestion, per channel."""
    tables = open_tables(spark, location, settings)
    return arrival_delays(
        {channel: tables[f"silver_{feed}"] for feed, channel in silver.CHANNELS.items()}
    )


def run_message_offset_audit(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report volume, missing offsets and corrupt payloads for each partition of both topics."""
    tables = open_tables(spark, location, settings)
    messages_by_feed = {
        feed: tables.for_parsing(f"bronze_{feed}") for feed in schemas.PAYLOAD_FIELDS
    }
    return union_with_label(
        "feed",
        {
            feed: message_offset_audit(messages, feed)
            for feed, messages in messages_by_feed.items()
        },
    )
