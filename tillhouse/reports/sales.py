"""Executive dashboard: chain-wide revenue, profit and growth, by product and customer segment.

Sales are pre-aggregated by key before dimension joins to limit skew: a best seller has at most one row per day.
`sales` is the sales fact or any finer-grained DataFrame with the same keys and measures.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import percent, rounded, total, whole_number
from tillhouse.functions.times import utc_midnight, utc_date, utc_month
from tillhouse.operators.history import join_as_of
from tillhouse.operators.latest import max_timestamp
from tillhouse.plans import silver
from tillhouse.plans.model import open_tables
from tillhouse.settings import DEFAULT_SETTINGS, Settings

# Defaults for missing product data: cost as a fraction of retail price, and brand name.
ASSUMED_COST_SHARE = 0.6
NO_BRAND = "Unbranded"

PRICE_EFFECT_DAYS = 14


def profit_margins(sales_with_revenue: DataFrame, products: DataFrame) -> DataFrame:
    """Compute chain-wide revenue, profit and margin. Sales of unknown products add revenue but no profit."""
    revenue = F.sum("revenue")
    profit = F.sum(F.col("revenue") - F.col("units") * _unit_cost_or_default())
    return (
        product_totals(sales_with_revenue)
        .join(products, "product_id", "left")
        .agg(
            rounded(revenue).alias("total_revenue"),
            rounded(profit).alias("total_profit"),
            rounded(percent(profit, revenue)).alias("profit_margin_pct"),
        )
    )


def yoy_growth(sales: DataFrame) -> DataFrame:
    """Compute year-over-year revenue growth per month, latest year first. Undated sales get their own row."""
    monthly_revenue = sales.groupBy(
        F.year("order_date").alias("year"), F.month("order_date").alias("month")
    ).agg(F.sum("daily_revenue").alias("revenue"))
    prior_year_window = Window.partitionBy("month").orderBy("year").rangeBetween(-1, -1)
    with_prior_year = monthly_revenue.withColumn(
        "prior",
        F.when(F.col("year").isNotNull(), F.sum("revenue").over(prior_year_window)),
    )
    return with_prior_year.orderBy(F.desc("year"), "month").select(
        F.expr("year AS current_year"),
        F.expr("monthname(make_date(year, month, 1)) AS month_name"),
        F.expr("revenue AS current_year_revenue"),
        F.expr("prior AS prior_year_revenue"),
        rounded(percent(F.col("revenue") - F.col("prior"), F.col("prior"))).alias(
            "yoy_growth_pct"
        ),
    )


def brand_breakdown(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate revenue and units of current products by brand, highest revenue first."""
    by_brand = (
        product_totals(sales).join(products, "product_id").groupBy(_brand_or_default())
    )
    return by_brand.agg(
        rounded(F.sum("revenue")).alias("brand_revenue"),
        F.sum("units").alias("total_units_sold"),
    ).orderBy(F.desc("brand_revenue"))


def product_totals(sales: DataFrame) -> DataFrame:
    """Aggregate `revenue` and `units` for each product sold."""
    return sales.groupBy("product_id").agg(
        F.sum("daily_revenue").alias("revenue"),
        F.sum("total_units_sold").alias("units"),
    )


def return_rates(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute the unit return rate per product. Returns aren't linked to sales, so a rate may exceed 100%."""
    units_returned = (
        returns.select("product_id", whole_number("quantity").alias("quantity"))
        .filter("product_id IS NOT NULL AND quantity > 0")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units_returned"))
    )
    units_sold = product_totals(sales).selectExpr("product_id", "units AS units_sold")
    joined = units_sold.join(units_returned, "product_id", "full").fillna(0)
    return joined.withColumn(
        "return_rate_pct", percent(F.col("units_returned"), F.col("units_sold"))
    )


def sales_at_historic_prices(
    pos_lines: DataFrame, product_history: DataFrame
) -> DataFrame:
    """Restate POS revenue and cost per month and brand, using the price and cost in effect at the time of sale.

    Units sold while their product had no active version or no positive price are counted as unpriced.
    """
    units_sold = (
        pos_lines.filter("order_date IS NOT NULL")
        .groupBy("product_id", "order_date")
        .agg(F.sum("quantity").alias("units"))
    )
    is_priced = F.col("product_retail_price") > 0
    priced_units = F.when(is_priced, F.col("units"))
    return (
        join_as_of(
            units_sold,
            product_history.drop("product_name"),
            "product_id",
            F.col("order_date"),
            "left",
        )
        .groupBy(utc_month("order_date").alias("sales_month"), _brand_or_default())
        .agg(
            total(priced_units).alias("priced_units"),
            (total("units") - total(priced_units)).alias("unpriced_units"),
            total(priced_units * F.col("product_retail_price")).alias("revenue"),
            total(priced_units * _unit_cost_or_default()).alias("cost"),
        )
    )


def sales_by_customer_profile(
    sales: DataFrame, customer_history: DataFrame
) -> DataFrame:
    """Aggregate yearly sales by customer country, income band and education as of the start of the sale date."""
    profile_cols = "customer_country", "yearly_income", "education"
    daily_sales = sales.groupBy("customer_id", "order_date").agg(
        F.sum("total_units_sold").alias("units"),
        F.sum("daily_revenue").alias("revenue"),
    )
    return (
        join_as_of(
            daily_sales, customer_history, "customer_id", utc_midnight("order_date")
        )
        .groupBy(F.year("order_date").alias("sales_year"), *profile_cols)
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            F.sum("units").alias("units"),
            total("revenue").alias("revenue"),
        )
    )


def price_change_effects(
    sales: DataFrame,
    product_history: DataFrame,
    as_of: datetime | None,
    days: int = PRICE_EFFECT_DAYS,
) -> DataFrame:
    """Compare units sold in the `days` before and after each product price change, excluding the change date.

    `elasticity` is the relative change in units divided by the relative change in price. Relisting a product at a
    different price does not count as a change. `is_complete` is true if the post-change period had ended by `as_of`;
    until then, its sales are partial and `elasticity` is null.
    """
    version_window = Window.partitionBy("product_id").orderBy("start_at")
    is_contiguous = F.lag("end_at").over(version_window) == F.col("start_at")
    price_changes = product_history.select(
        "product_id",
        F.col("start_at").alias("changed_at"),
        F.when(is_contiguous, F.lag("product_retail_price").over(version_window)).alias(
            "old_price"
        ),
        F.col("product_retail_price").alias("new_price"),
    ).filter("old_price > 0 AND new_price > 0 AND old_price <> new_price")
    daily_units = sales.groupBy("product_id", "order_date").agg(
        F.sum("total_units_sold").alias("units")
    )
    days_since_change = F.datediff("order_date", utc_date("changed_at"))
    units_by_change = (
        price_changes.join(daily_units, "product_id", "left")
        .groupBy(*price_changes.columns)
        .agg(
            total(F.when(days_since_change.between(-days, -1), F.col("units"))).alias(
                "units_before"
            ),
            total(F.when(days_since_change.between(1, days), F.col("units"))).alias(
                "units_after"
            ),
        )
    )
    elasticity = F.expr(
        "try_divide(try_divide(units_after, units_before) - 1, new_price / old_price - 1)"
    )
    is_complete = (
        F.datediff(utc_date(F.lit(as_of).cast("timestamp")), utc_date("changed_at"))
        > days
    ).eqNullSafe(True)
    return units_by_change.withColumns(
        {"elasticity": F.when(is_complete, elasticity), "is_complete": is_complete}
    )


def _unit_cost_or_default() -> Column:
    return F.coalesce(
        "product_cost", F.col("product_retail_price") * ASSUMED_COST_SHARE
    )


def _brand_or_default() -> Column:
    return F.coalesce("product_brand", F.lit(NO_BRAND)).alias("product_brand")


def run_profit_margins(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report chain-wide revenue, profit and margin."""
    tables = open_tables(spark, location, settings)
    return profit_margins(tables.sales_with_revenue(), tables.current("products"))


def run_yoy_growth(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report year-over-year revenue growth per month."""
    return yoy_growth(open_tables(spark, location, settings).sales())


def run_brand_breakdown(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report revenue and units sold by brand."""
    tables = open_tables(spark, location, settings)
    return brand_breakdown(tables.product_sales(), tables.current("products"))


def run_return_rates(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report units returned as a percentage of units sold, per product."""
    tables = open_tables(spark, location, settings)
    return return_rates(tables.product_sales(), tables["bronze_returns"])


def run_sales_at_historic_prices(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report POS revenue and cost per month and brand, using point-in-time prices and costs."""
    tables = open_tables(spark, location, settings)
    lines = silver.get_sold_lines(tables.for_parsing("bronze_transactions"))
    return sales_at_historic_prices(lines, tables["scd2_products"])


def run_sales_by_customer_profile(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report yearly sales by customer country, income band and education as of the sale date."""
    tables = open_tables(spark, location, settings)
    return sales_by_customer_profile(tables.sales(), tables["scd2_customers"])


def run_price_change_effects(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report units sold in the two weeks before and after each price change."""
    tables = open_tables(spark, location, settings)
    last_ingested_at = max_timestamp(tables["bronze_transactions"], "ingested_at")
    return price_change_effects(
        tables.sales(), tables["scd2_products"], last_ingested_at
    )
