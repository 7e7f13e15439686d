"""Incremental aggregates maintained by merging each micro-batch of a stream into a stored table.

The table itself holds the state. Bounding a state store with a watermark would drop late rows; here a row of any
age is merged into its partition, at a cost that is independent of the total table size.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.sketches import (
    distinct_sketch,
    estimate_distinct_count,
    merge_sketches,
)
from tillhouse.functions.times import period_start, utc_date, utc_minute
from tillhouse.operators.quality import passes_rules
from tillhouse.operators.sizing import estimate_task_count
from tillhouse.plans import gold, silver
from tillhouse.plans.model import Tables
from tillhouse.reports.operations import latest_readings, shelf_states
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources import schemas
from tillhouse.sources.literal import empty_like
from tillhouse.sources.tables import MergedTable, Transform


class IncrementalAggregate(ABC):
    """An aggregate over an entire stream, stored at `path`. Replaying a batch after a restart is idempotent.

    Each subclass has a `follow` method that starts a query on its raw input. The query processes the available data
    and stops, or keeps running if `every` sets a trigger interval such as "30 seconds".
    """

    SORT_BY: str | None = None

    def __init__(
        self, spark: SparkSession, path: object, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        self.settings = settings
        self.table = MergedTable(spark, path, self._part(), self._combine, self.SORT_BY)

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the aggregate over all batches processed so far."""

    @abstractmethod
    def _combine(self, df: DataFrame) -> DataFrame:
        """Combine existing and new rows into one row per key."""

    @abstractmethod
    def _part(self) -> Column:
        """Return the table's partition expression."""

    def _start(
        self, stream: DataFrame, aggregate_batch: Transform, every: str | None
    ) -> StreamingQuery:
        """Start the streaming query, using `aggregate_batch` to convert each batch into table rows."""

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not self.table.has_reached(batch_id):
                self.table.merge(aggregate_batch(batch_df), batch_id)

        if not self.table.exists():
            self.table.create(aggregate_batch(empty_like(stream)).schema)
        return self.table.feed(stream, merge_batch, every)

    def _cleansed(self, table_name: str, df: DataFrame) -> DataFrame:
        return df.filter(passes_rules(self.settings.rules[table_name]))


class LiveSales(IncrementalAggregate):
    """The daily sales fact table. Stores the sum and count of prices because per-batch averages cannot be merged."""

    SORT_BY = "order_date"

    def follow(
        self,
        transactions: DataFrame,
        order_messages: DataFrame,
        tables: Tables,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start the query, cleansing each batch with the quality rules and current catalog from `tables`."""

        def aggregate_batch(batch_df: DataFrame) -> DataFrame:
            sales = tables.afresh().sale_lines(
                batch_df.filter("is_line"), batch_df.filter("NOT is_line")
            )
            return gold.fact_totals(sales, estimate_task_count(batch_df))

        lines = transactions.selectExpr(
            "true AS is_line", *schemas.CSV_COLUMNS["transactions"], "ingested_at"
        )
        messages = order_messages.selectExpr(
            "false AS is_line", "msg_value", "ingested_at"
        )
        return self._start(
            lines.unionByName(messages, allowMissingColumns=True),
            aggregate_batch,
            every,
        )

    def read(self) -> DataFrame:
        return gold.sales_from_totals(self.table.read())

    def _combine(self, df: DataFrame) -> DataFrame:
        return gold.fact_totals(df)

    def _part(self) -> Column:
        return period_start(F.col("order_date"), self.settings.period)


class LiveOrderVelocity(IncrementalAggregate):
    """Lines, units and distinct orders per minute. Orders are stored as a sketch, so their count is approximate."""

    SORT_BY = "streaming_minute"

    def follow(
        self, order_messages: DataFrame, tables: Tables, every: str | None = None
    ) -> StreamingQuery:
        """Start the query, cleansing each batch with the current catalog from `tables`."""

        def aggregate_batch(batch_df: DataFrame) -> DataFrame:
            orders = self._cleansed(
                "silver_orders", silver.orders(batch_df, tables.afresh().catalog)
            )
            return orders.groupBy(
                utc_minute("order_date").alias("streaming_minute")
            ).agg(
                F.count("*").alias("line_count"),
                F.sum("quantity").alias("units_per_minute"),
                distinct_sketch("order_id").alias("orders"),
            )

        return self._start(
            order_messages.select("msg_value", "ingested_at"), aggregate_batch, every
        )

    def read(self) -> DataFrame:
        return (
            self.table.read()
            .withColumn("orders_per_minute", estimate_distinct_count("orders"))
            .drop("orders")
        )

    def _combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy("streaming_minute").agg(
            F.sum("line_count").alias("line_count"),
            F.sum("units_per_minute").alias("units_per_minute"),
            merge_sketches("orders").alias("orders"),
        )

    def _part(self) -> Column:
        return period_start(utc_date("streaming_minute"), self.settings.period)


class LiveStock(IncrementalAggregate):
    """The latest reading for each shelf. A late-arriving older reading never overwrites a newer one."""

    STORE_BUCKETS = 8

    def follow(
        self, inventory_messages: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        readings = self._cleansed(
            "silver_inventory", silver.inventory(inventory_messages)
        )
        return self._start(readings, latest_readings, every)

    def read(self) -> DataFrame:
        return shelf_states(self.table.read())

    def _combine(self, df: DataFrame) -> DataFrame:
        return latest_readings(df)

    def _part(self) -> Column:
        return F.pmod(F.xxhash64("store_id"), F.lit(self.STORE_BUCKETS))
