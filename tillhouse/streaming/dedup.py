"""Streaming deduplication of order messages duplicated by producer retries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.lookup import Lookup
from tillhouse.plans import bronze
from tillhouse.streaming.timeline import TimePartitionedTable

_FIELDS = (
    "order_id",
    "product_id",
    "customer_id",
    "store_id",
    "quantity",
    "unit_price",
    "event_timestamp",
)


class UniqueOrders:
    """A table with one row per distinct order payload, however far apart its duplicates arrive.

    Duplicates are byte-identical and so share an event time. Each micro-batch is therefore checked only against the
    stored hashes for the hours it covers, which aren't shuffled unless the batch is large. No state accumulates in
    memory and none expires.
    """

    def __init__(self, spark: SparkSession, path: object) -> None:
        self.seen = TimePartitionedTable(spark, path, "event_timestamp")
        self.table = self.seen.table

    def follow(
        self, messages_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start appending. The query processes available data and stops, unless `every` sets a trigger interval."""
        parsed_df = bronze.with_payload(
            messages_df.select("msg_value").dropna(), "orders"
        )
        payloads_df = parsed_df.select(
            F.sha2("msg_value", 256).alias("payload_sha256"), *_FIELDS
        )
        self.seen.create(like=payloads_df)
        return self.table.feed(payloads_df, self._append, every)

    def read(self) -> DataFrame:
        return self.seen.read()

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.table.has_reached(batch_id):
            incoming = Lookup(batch_df.distinct(), "payload_sha256")
            stored_hashes_df = self.seen.around(
                incoming.table, F.col("event_timestamp")
            ).select("payload_sha256")
            self.seen.append(
                incoming.table.join(
                    incoming.join(stored_hashes_df, "semi"), "payload_sha256", "anti"
                ),
                batch_id,
            )
