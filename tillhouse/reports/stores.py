"""Regional dashboard: sales by region and store, leaderboards and daily trends.

Sales are pre-aggregated by store before joining the store dimension. Sales with no matching store are excluded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import rounded, total
from tillhouse.functions.times import cell_instant, utc_date
from tillhouse.operators.lookup import Lookup
from tillhouse.plans.model import Tables, open_tables
from tillhouse.settings import DEFAULT_SETTINGS, Settings

LEADERBOARD_SIZE = 10


def store_territories(stores: DataFrame, regions: DataFrame) -> DataFrame:
    """Add `store_region` to stores, falling back to the state. A store appears once per delivery of its region row."""
    joined = stores.join(
        regions.select("region_id", "sales_region"), "region_id", "left"
    )
    return joined.withColumn("store_region", F.coalesce("sales_region", "store_state"))


def regional_store_sales(
    sales: DataFrame, stores: DataFrame, regions: DataFrame
) -> DataFrame:
    """Aggregate revenue and transactions by region and store, highest revenue first."""
    return (
        _store_totals(sales)
        .join(store_territories(stores, regions), "store_id")
        .groupBy("store_region", "store_name", "store_city", "store_state")
        .agg(
            rounded(F.sum("revenue")).alias("regional_revenue"),
            F.sum("orders").alias("total_transactions"),
        )
        .orderBy(F.desc("regional_revenue"))
    )


def top_stores(
    sales: DataFrame, stores: DataFrame, size: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the chain's top `size` stores by revenue. Ties share a rank."""
    top_n = (
        _store_totals(sales)
        .join(stores, "store_id")
        .groupBy("store_name", "store_city")
        .agg(rounded(F.sum("revenue")).alias("store_revenue"))
        .orderBy(F.desc("store_revenue"), "store_name", "store_city")
        .limit(size)
    )
    # Ranking after the limit is safe because every higher-ranked row is also in the top N.
    return top_n.withColumn(
        "regional_rank", F.rank().over(Window.orderBy(F.desc("store_revenue")))
    )


def top_stores_by_region(
    regional_sales: DataFrame, size: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top `size` stores by revenue in each region, from the output of `regional_store_sales`."""
    store_cols = "store_name", "store_city", "store_state"
    region_window = Window.partitionBy("store_region")
    row_number = F.row_number().over(
        region_window.orderBy(F.desc("regional_revenue"), *store_cols)
    )
    top_n = regional_sales.withColumn("place", row_number).filter(
        F.col("place") <= size
    )
    rank = F.rank().over(region_window.orderBy(F.desc("regional_revenue")))
    return top_n.select(
        "store_region",
        *store_cols,
        F.expr("regional_revenue AS store_revenue"),
        rank.alias("regional_rank"),
    )


def sales_rollup(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Roll up revenue, units and exact distinct customers at the store, city, state and chain levels."""
    hierarchy_cols = "store_state", "store_city", "store_id"
    customer_totals = sales.groupBy("store_id", "customer_id").agg(
        F.sum("daily_revenue").alias("revenue"),
        F.sum("total_units_sold").alias("units"),
    )
    level_expr = "CASE grouping_id() WHEN 0 THEN 'store' WHEN 1 THEN 'city' WHEN 3 THEN 'state' ELSE 'chain' END"
    return (
        Lookup(stores.select(*hierarchy_cols), "store_id")
        .join(customer_totals)
        .rollup(*hierarchy_cols)
        .agg(
            F.expr(level_expr).alias("rollup_level"),
            total("revenue").alias("revenue"),
            F.sum("units").alias("units"),
            F.count_distinct("customer_id").alias("customers"),
        )
        .select("rollup_level", *hierarchy_cols, "revenue", "units", "customers")
    )


def store_daily_trend(
    sales: DataFrame, stores: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute revenue for every store and calendar date, with rolling seven-day and year-to-date totals.

    The totals include sales on dates missing from the calendar. Each store's window holds one row per day.
    """
    # The collected set stays small: even with redeliveries, a calendar has at most 366 distinct dates per year.
    calendar_dates = calendar.select(
        F.collect_set(utc_date(cell_instant("calendar_date")))
    ).scalar()
    date_spine = stores.select(
        "store_id",
        F.explode(calendar_dates).alias("sales_date"),
        F.lit(True).alias("is_listed"),
    )
    dated_sales = sales.filter("order_date IS NOT NULL").selectExpr(
        "store_id", "order_date AS sales_date", "daily_revenue"
    )
    daily_sales = (
        date_spine.unionByName(dated_sales, allowMissingColumns=True)
        .groupBy("store_id", "sales_date")
        .agg(
            total("daily_revenue").alias("revenue"),
            F.bool_or("is_listed").alias("is_listed"),
        )
    )
    rolling_7d_window = (
        Window.partitionBy("store_id")
        .orderBy(F.unix_date("sales_date"))
        .rangeBetween(-6, 0)
    )
    ytd_window = Window.partitionBy("store_id", F.year("sales_date")).orderBy(
        "sales_date"
    )
    trend = daily_sales.withColumn(
        "revenue_7d", F.sum("revenue").over(rolling_7d_window)
    )
    trend = trend.withColumn("revenue_ytd", F.sum("revenue").over(ytd_window))
    revenue_cols = (
        rounded(name).alias(name) for name in ("revenue", "revenue_7d", "revenue_ytd")
    )
    return trend.filter("is_listed").select("store_id", "sales_date", *revenue_cols)


def regional_report(tables: Tables) -> DataFrame:
    """Run `regional_store_sales` against a warehouse or an archive."""
    return regional_store_sales(
        tables.sales(), tables.current("stores"), tables["bronze_regions"]
    )


def _store_totals(sales: DataFrame) -> DataFrame:
    return sales.groupBy("store_id").agg(
        F.sum("daily_revenue").alias("revenue"), F.sum("order_count").alias("orders")
    )


def run_regional_store_sales(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report revenue and transactions by region and store."""
    return regional_report(open_tables(spark, location, settings))


def run_top_stores(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the top ten stores by revenue."""
    tables = open_tables(spark, location, settings)
    return top_stores(tables.sales(), tables.current("stores"))


def run_top_stores_by_region(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the top ten stores by revenue in each region."""
    return top_stores_by_region(run_regional_store_sales(spark, location, settings))


def run_sales_rollup(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report sales and distinct customers at the store, city, state and chain levels."""
    tables = open_tables(spark, location, settings)
    return sales_rollup(tables.sales(), tables.current("stores"))


def run_store_daily_trend(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report revenue for every store and calendar date, with rolling seven-day and year-to-date totals."""
    tables = open_tables(spark, location, settings)
    return store_daily_trend(
        tables.sales(), tables.current("stores"), tables["dim_calendar"]
    )
