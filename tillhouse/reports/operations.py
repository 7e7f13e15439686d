"""Operations dashboard: order velocity and inventory levels."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import is_since_24h_before, utc_minute
from tillhouse.operators.latest import max_timestamp, latest_per_key
from tillhouse.operators.ordered import OrderedGroups
from tillhouse.plans.gold import SHELF_KEYS
from tillhouse.plans.model import open_tables
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.scratch import materialize

# Order a shelf's readings by event time, falling back to arrival order for ties and nulls.
READING_ORDER = ("last_updated", "ingested_at", "msg_partition", "msg_offset")
COVER_PERIOD_DAYS = 28


def order_velocity(orders: DataFrame, as_of: datetime | None) -> DataFrame:
    """Return distinct orders and total units per minute, starting 24 hours before `as_of`, oldest first."""
    return (
        orders.filter(is_since_24h_before("order_date", as_of))
        .groupBy(utc_minute("order_date").alias("streaming_minute"))
        .agg(
            F.count_distinct("order_id").alias("orders_per_minute"),
            F.sum("quantity").alias("units_per_minute"),
        )
        .orderBy("streaming_minute")
    )


def is_low() -> Column:
    """Return whether a reading is flagged for restocking or is at or below its reorder level. Never null."""
    return F.expr("(restock_flag OR stock_on_hand <= reorder_level) IS TRUE")


def latest_readings(readings: DataFrame) -> DataFrame:
    """Return the latest reading for each shelf."""
    return latest_per_key(readings, SHELF_KEYS, READING_ORDER)


def shelf_states(latest_df: DataFrame) -> DataFrame:
    """Format the output of `latest_readings` for display, dropping message metadata and adding `is_low`."""
    reading_cols = (
        "event_id",
        "stock_on_hand",
        "reorder_level",
        "restock_flag",
        "last_updated",
    )
    return latest_df.select(*SHELF_KEYS, *reading_cols, is_low().alias("is_low"))


def low_inventory_alerts(readings: DataFrame) -> DataFrame:
    """Return shelves that are currently low, lowest stock first. Shelves that have been restocked are excluded."""
    low_stock = latest_readings(readings.drop("event_id")).filter(is_low())
    # Include the shelf keys to avoid skew: sorting by stock alone would send all empty shelves to one task.
    sorted_alerts = low_stock.orderBy("stock_on_hand", *SHELF_KEYS)
    return sorted_alerts.select(
        *SHELF_KEYS, "stock_on_hand", "reorder_level", "restock_flag", "last_updated"
    )


def stock_cover_days(
    readings: DataFrame, sales: DataFrame, known_sale_date: date | None = None
) -> DataFrame:
    """Compute days of cover per shelf from its latest stock and its sales rate over the chain's last four weeks.

    Sales are scanned once. `known_sale_date` may be any date with a sale; rows over four weeks older skip the shuffle.
    """

    def is_in_cover_period(end_date: Column) -> Column:
        return F.col("order_date") > F.date_sub(end_date, COVER_PERIOD_DAYS)

    valid_readings = readings.dropna(subset=list(SHELF_KEYS)).select(
        *SHELF_KEYS, *READING_ORDER, "stock_on_hand"
    )
    recent_sales = (
        sales.filter(is_in_cover_period(F.lit(known_sale_date)))
        if known_sale_date
        else sales
    )
    daily_units = materialize(
        recent_sales.groupBy(*SHELF_KEYS, "order_date").agg(
            F.sum("total_units_sold").alias("units")
        )
    )
    last_sale_date = daily_units.agg(F.max("order_date")).scalar()
    units_sold = (
        daily_units.filter(is_in_cover_period(last_sale_date))
        .groupBy(*SHELF_KEYS)
        .agg(F.sum("units").alias("units"))
    )
    days_of_cover = F.try_divide(
        F.col("stock_on_hand") * float(COVER_PERIOD_DAYS), "units"
    )
    return (
        latest_readings(valid_readings)
        .join(units_sold, list(SHELF_KEYS), "left")
        .select(
            *SHELF_KEYS,
            "stock_on_hand",
            F.zeroifnull("units").alias("units_sold_28d"),
            days_of_cover.alias("days_of_cover"),
        )
    )


def shelf_timelines(readings: DataFrame) -> OrderedGroups:
    """Order readings within each shelf and add `is_low`, dropping rows with a null shelf key or event time."""
    valid_readings = readings.dropna(subset=[*SHELF_KEYS, "last_updated"]).select(
        *SHELF_KEYS,
        *READING_ORDER,
        "stock_on_hand",
        "reorder_level",
        is_low().alias("is_low"),
    )
    return OrderedGroups.of(valid_readings, SHELF_KEYS, READING_ORDER)


def low_stock_episodes(readings: DataFrame) -> DataFrame:
    """Group each shelf's consecutive low readings into episodes, with their minimum stock and recovery time."""
    refill_indicator = (~F.col("is_low")).cast("int")
    with_refill_counts = (
        shelf_timelines(readings).with_running_total("refills", refill_indicator).rows
    )
    # Gaps and islands: consecutive low readings and the reading that ends them share the same count of prior refills.
    episodes = with_refill_counts.groupBy(
        *SHELF_KEYS, (F.col("refills") - refill_indicator).alias("refills_before")
    ).agg(
        F.expr("min(last_updated) AS started_at"),
        F.expr("max(last_updated) FILTER (WHERE NOT is_low) AS recovered_at"),
        F.expr("count_if(is_low) AS reading_count"),
        F.expr("min(stock_on_hand) FILTER (WHERE is_low) AS lowest_stock"),
    )
    numbered_episodes = OrderedGroups.of(
        episodes.filter("reading_count > 0"), SHELF_KEYS, ["refills_before"]
    ).with_row_number("n")
    return numbered_episodes.rows.selectExpr(
        *SHELF_KEYS,
        "int(n) AS episode_number",
        "started_at",
        "recovered_at",
        "reading_count",
        "lowest_stock",
    )


def run_order_velocity(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report streamed orders and units per minute for the 24 hours up to the last ingested message."""
    tables = open_tables(spark, location, settings)
    return order_velocity(
        tables["silver_orders"], max_timestamp(tables["bronze_orders"], "ingested_at")
    )


def run_latest_readings(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the current stock of each shelf, based on its latest reading."""
    return shelf_states(
        latest_readings(open_tables(spark, location, settings)["silver_inventory"])
    )


def run_low_inventory_alerts(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report shelves that need restocking, based on their latest reading."""
    return low_inventory_alerts(
        open_tables(spark, location, settings)["silver_inventory"]
    )


def run_stock_cover_days(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report days of stock cover for each shelf at its recent sales rate."""
    tables = open_tables(spark, location, settings)
    known_sale_date = tables.recent_sales().agg(F.max("order_date")).first()[0]
    return stock_cover_days(tables["silver_inventory"], tables.sales(), known_sale_date)


def run_low_stock_episodes(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report each shelf's low-stock episodes and when it was restocked."""
    return low_stock_episodes(
        open_tables(spark, location, settings).for_rereading("silver_inventory")
    )
