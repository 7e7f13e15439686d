"""Match each streamed sale to subsequent shelf readings to detect shelves that have stopped reporting."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.times import utc_date
from tillhouse.operators.lookup import Lookup
from tillhouse.operators.quality import passes_rules
from tillhouse.plans import bronze, silver
from tillhouse.plans.gold import SHELF_KEYS
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.literal import empty_like
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import MergedTable
from tillhouse.streaming.timeline import TimePartitionedTable

MATCH_WINDOW = timedelta(seconds=60)

_ORDER_KEY = ["order_partition", "order_offset"]
_ORDER_COLUMNS = (*_ORDER_KEY, "order_id", *SHELF_KEYS, "event_timestamp")
_READING_COLUMNS = (
    "reading_partition",
    "reading_offset",
    "last_updated",
    "stock_on_hand",
)

# Source event columns, mapped by position to the order and reading columns above.
_ORDER_EVENT_COLUMNS = ("msg_partition", "msg_offset", "order_id", *SHELF_KEYS, "at")
_READING_EVENT_COLUMNS = ("msg_partition", "msg_offset", "at", "stock_on_hand")


class StockMatches:
    """A stream-stream join of orders and shelf readings, stored under `path`.

    A watermarked join would drop messages that arrive days late and delay the most recent unmatched orders. Instead,
    both sides are stored in a time-partitioned table, and each batch is joined with the hours around its own rows.
    """

    def __init__(
        self, spark: SparkSession, path: object, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        self.events = TimePartitionedTable(spark, f"{path}/events", "at")
        event_date = utc_date("event_timestamp")
        self.table = MergedTable(
            spark,
            f"{path}/matches",
            event_date,
            _drop_superseded_unmatched_rows,
            sort_by="event_timestamp",
        )
        self.settings = settings

    def follow(
        self,
        order_messages: DataFrame,
        inventory_messages: DataFrame,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start the query. It processes the available data and stops, unless `every` sets a trigger interval."""
        orders = bronze.parse_messages(order_messages, "orders")
        readings = silver.inventory(inventory_messages).filter(
            passes_rules(self.settings.rules["silver_inventory"])
        )
        common_cols = "msg_partition", "msg_offset", *SHELF_KEYS
        order_events = orders.selectExpr(
            "true AS is_order", *common_cols, "event_timestamp AS at", "order_id"
        )
        reading_events = readings.selectExpr(
            "false AS is_order", *common_cols, "last_updated AS at", "stock_on_hand"
        )
        events = order_events.unionByName(
            reading_events, allowMissingColumns=True
        ).dropna(subset=[*SHELF_KEYS, "at"])
        self.events.create(like=events)
        if not self.table.exists():
            self.table.create(
                _match_new_events(empty_like(events), empty_like(events)).schema
            )
        return self.table.feed(events, self._match, every)

    def read(self) -> DataFrame:
        """Return one row per order and matching reading. An order with no match yet has one row with a null reading."""
        return self.table.read()

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge the matches for one batch. Events are appended last so a replayed batch never joins its stored copy."""
        if self.events.table.has_reached(batch_id):
            return
        new_events = materialize(batch_df)
        event_time = F.col("at")
        if not self.table.has_reached(batch_id):
            self.table.merge(
                _match_new_events(
                    new_events,
                    self.events.around(
                        new_events, event_time - MATCH_WINDOW, event_time + MATCH_WINDOW
                    ),
                ),
                batch_id,
            )
        self.events.append(new_events, batch_id)


def _match_new_events(new_events: DataFrame, stored_events: DataFrame) -> DataFrame:
    """Return the matches of new events with each other and with stored events, plus any unmatched new orders."""
    new_orders = new_events.filter("is_order")
    matches = materialize(_pairs(new_events, stored_events.unionByName(new_orders)))
    return _drop_superseded_unmatched_rows(
        matches.unionByName(
            new_orders.select(*_ORDER_EVENT_COLUMNS).toDF(*_ORDER_COLUMNS),
            allowMissingColumns=True,
        )
    )


def _pairs(small_df: DataFrame, large_df: DataFrame) -> DataFrame:
    """Join orders on either side to the other side's readings for the same shelf, up to `MATCH_WINDOW` later.

    Timestamps are binned into window-sized slots, and the slot is part of the join key. A reading can only match an
    order in the same or the previous slot, so even the busiest shelf is compared one minute at a time. The lookup
    handles skew by distributing a burst within one minute across tasks.
    """
    is_order, event = F.col("is_order"), F.struct("*")
    slot = F.floor(F.unix_seconds("at") / MATCH_WINDOW.total_seconds())
    join_slots = F.explode(F.array(slot, slot + F.when(is_order, 1).otherwise(-1)))
    lookup_df = small_df.select(
        *SHELF_KEYS,
        (~is_order).alias("is_order"),
        join_slots.alias("slot"),
        event.alias("seeker"),
    )
    candidates = large_df.select(
        *SHELF_KEYS, is_order, slot.alias("slot"), event.alias("found")
    )
    joined_df = (
        Lookup(lookup_df, *SHELF_KEYS, "is_order", "slot")
        .join(candidates)
        .selectExpr(
            "if(is_order, found, seeker) AS sale",
            "if(is_order, seeker, found) AS reading",
        )
    )
    matches = joined_df.filter(
        F.col("reading.at").between(F.col("sale.at"), F.col("sale.at") + MATCH_WINDOW)
    )
    columns = [f"sale.{name}" for name in _ORDER_EVENT_COLUMNS] + [
        f"reading.{name}" for name in _READING_EVENT_COLUMNS
    ]
    return matches.select(*columns).toDF(*_ORDER_COLUMNS, *_READING_COLUMNS)


def _drop_superseded_unmatched_rows(rows: DataFrame) -> DataFrame:
    """Drop the null-reading row for each order that also has a match."""
    matched_df = rows.filter("last_updated IS NOT NULL")
    unmatched_df = rows.filter("last_updated IS NULL")
    join_keys = [*_ORDER_KEY, *SHELF_KEYS, "event_timestamp"]
    return matched_df.unionByName(
        unmatched_df.join(matched_df.select(*join_keys).distinct(), join_keys, "anti")
    )
