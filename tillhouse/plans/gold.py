"""Fact tables and calendar dimension of the star schema. The other dimensions are the current SCD2 versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.times import utc_date
from tillhouse.operators.sizing import estimate_task_count
from tillhouse.sources import schemas

SALES_GRAIN = ("store_id", "product_id", "customer_id", "order_date")
SHELF_KEYS = ("store_id", "product_id")

_MEASURE_TYPES = {
    "daily_revenue": "double",
    "total_units_sold": "bigint",
    "order_count": "bigint",
    "price_sum": "double",
    "price_count": "bigint",
}


def fact_sales(transactions: DataFrame, orders: DataFrame) -> DataFrame:
    """Return revenue, units, line count and average price per store, product, customer and day across both channels."""
    return sales_from_totals(aggregate_sales(sale_lines(transactions, orders)))


def sale_lines(transactions: DataFrame, orders: DataFrame) -> DataFrame:
    """Union the cleansed lines of both channels and compute their sales fact measures."""
    return line_measures(transactions.unionByName(orders, allowMissingColumns=True))


def line_measures(
    lines: DataFrame, has_order_id: str = "order_id IS NOT NULL"
) -> DataFrame:
    """Select the keys and measures of each line. All measures are additive, so lines can be aggregated in any order."""
    return lines.select(
        "store_id",
        "product_id",
        "customer_id",
        utc_date("order_date").alias("order_date"),
        F.expr("total_amount AS daily_revenue"),
        F.expr("bigint(quantity) AS total_units_sold"),
        F.expr(f"bigint({has_order_id}) AS order_count"),
        F.expr("unit_price AS price_sum"),
        F.expr("bigint(unit_price IS NOT NULL) AS price_count"),
    )


def aggregate_sales(lines: DataFrame, grain: Sequence[str] = SALES_GRAIN) -> DataFrame:
    """Sum the measures at the given grain. Accepts sale lines or previous results of this function."""
    return lines.groupBy(*grain).agg(
        *(F.sum(name).alias(name) for name in _MEASURE_TYPES)
    )


def fact_totals(lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """Run `aggregate_sales` at the fact grain in partitions of bounded size. Omitting `tasks` triggers a row count.

    The fact has nearly one row per line, so map-side aggregation would hold a whole input split in memory for no gain.
    """
    return aggregate_sales(
        lines.repartition(tasks or estimate_task_count(lines), *SALES_GRAIN)
    )


def totals_schema() -> StructType:
    """Return the output schema of `aggregate_sales` at the fact grain."""
    return StructType.fromDDL(
        schemas.to_ddl(
            schemas.text_fields(*SALES_GRAIN) | {"order_date": "date"} | _MEASURE_TYPES
        )
    )


def sales_from_totals(totals: DataFrame) -> DataFrame:
    """Replace `price_sum` and `price_count` with the average unit price."""
    price_columns = "price_sum", "price_count"
    return totals.withColumn("avg_unit_price", F.try_divide(*price_columns)).drop(
        *price_columns
    )


def fact_inventory(readings: DataFrame) -> DataFrame:
    """Sum all stock readings per store and product, and compare the total with the maximum reorder level.

    `current_stock` is therefore not the latest stock level. Use `reports.operations.latest_readings` for that.
    """
    totals = readings.groupBy(*SHELF_KEYS).agg(
        F.sum("stock_on_hand").alias("current_stock"),
        F.max("reorder_level").alias("reorder_threshold"),
    )
    return totals.selectExpr("*", "current_stock <= reorder_threshold AS is_low_stock")


def dim_calendar(calendar_rows: DataFrame) -> DataFrame:
    """Return the trading days as ingested. Reports that need typed dates parse them and skip invalid values."""
    return calendar_rows.select("calendar_date", *schemas.INGESTION_FIELDS)
