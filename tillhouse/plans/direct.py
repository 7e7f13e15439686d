"""Compute sales fact aggregates directly from the raw feeds when the cleansed lines are not needed.

The silver catalog join fans each sale out to one row per catalog entry of its product. All fact measures are additive,
so multiplying by the entry count and by the sum of the entry prices gives the same totals. This avoids the fan-out,
lets both channels share one join, and allows lines to be aggregated before pricing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import utc_month
from tillhouse.operators.quality import passes_rules
from tillhouse.operators.stacking import union_with_label
from tillhouse.plans import gold, silver
from tillhouse.settings import DEFAULT_RULES, Rules
from tillhouse.sources.scratch import materialize

# Number of hash buckets for grain keys. Caps the size of the broadcast key set.
_KEY_SLOTS = 1 << 21

# SQL expression for each measure of a line, or of pre-aggregated lines, after the join with the price list.
_PRICED_MEASURES = {
    "daily_revenue": "daily_revenue * if(is_till, coalesce(price_total, 0), entries)",
    "total_units_sold": "total_units_sold * coalesce(entries, 1)",
    "order_count": "order_count * coalesce(entries, 1)",
    "price_sum": "price_sum * if(is_till, price_total, entries)",
    "price_count": "price_count * coalesce(entries, 0)",
}


def has_default_sales_rules(rules: Mapping[str, Rules]) -> bool:
    """Return whether both sales tables use the default quality rules.

    Custom rules may reference catalog columns such as price or brand, so they require the join to run first.
    """
    return all(
        rules[name] == DEFAULT_RULES[name]
        for name in ("silver_transactions", "silver_orders")
    )


def price_list(cleansed_products: DataFrame) -> DataFrame:
    """Return one row per product with its catalog entry count (`entries`) and sum of prices (`price_total`)."""
    aggregations = F.expr("count(*) AS entries"), F.expr(
        "sum(product_retail_price) AS price_total"
    )
    return cleansed_products.groupBy("product_id").agg(*aggregations)


def unpriced_sales(till_lines: DataFrame, order_messages: DataFrame) -> DataFrame:
    """Return the fact measures of each valid raw line, assuming one catalog entry per product with a price of 1."""
    return _unpriced_lines(till_lines).unionByName(_unpriced_orders(order_messages))


def _unpriced_lines(till_lines: DataFrame) -> DataFrame:
    lines = (
        silver.parse_till_lines(till_lines)
        .filter(passes_rules(DEFAULT_RULES["silver_transactions"]))
        .selectExpr(
            "*",
            "1D AS unit_price",
            "double(quantity) AS total_amount",
            "customer_id IS NOT NULL AND order_date IS NOT NULL AS has_order_id",
        )
    )
    return gold.line_measures(lines, has_order_id="has_order_id").selectExpr(
        "*", "true AS is_till"
    )


def _unpriced_orders(order_messages: DataFrame) -> DataFrame:
    orders = silver.parse_order_lines(order_messages).filter(
        passes_rules(DEFAULT_RULES["silver_orders"])
    )
    return gold.line_measures(orders).selectExpr("*", "false AS is_till")


def apply_prices(sales_with_prices: DataFrame) -> DataFrame:
    """Compute the final measures of `unpriced_sales` left-joined to `price_list`. Drop orders for unknown products."""
    valid_sales = sales_with_prices.filter("is_till OR entries IS NOT NULL")
    keys = [name for name in gold.SALES_GRAIN if name in valid_sales.columns]
    return valid_sales.selectExpr(
        *keys, *(f"{expr} AS {name}" for name, expr in _PRICED_MEASURES.items())
    )


def aggregate_by_product(unpriced: DataFrame, prices: DataFrame) -> DataFrame:
    """Aggregate sales by product and channel, then apply prices.

    Pre-aggregation leaves at most two rows per product, so skewed join keys need no salting.
    """
    return apply_prices(
        gold.aggregate_sales(unpriced, ["product_id", "is_till"]).join(
            prices, "product_id", "left"
        )
    )


def sales_with_revenue(
    till_lines: DataFrame, order_messages: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return revenue and units per product, counting only fact rows with non-null revenue.

    A fact row has null revenue only if all its lines are orders without a price. Only lines in the same hash bucket as
    such an order are therefore shuffled at full grain. All others are pre-aggregated by product before the shuffle.
    """
    orders = materialize(_unpriced_orders(order_messages))
    bucket = F.pmod(F.xxhash64(*gold.SALES_GRAIN), F.lit(_KEY_SLOTS))
    null_revenue_buckets = (
        orders.filter("daily_revenue IS NULL").select(bucket.alias("slot")).distinct()
    )
    lines = (
        _unpriced_lines(till_lines)
        .unionByName(orders)
        .join(F.broadcast(null_revenue_buckets), bucket == F.col("slot"), "left")
    )
    keys = (
        F.when(F.col("slot").isNotNull(), F.col(name))
        for name in gold.SALES_GRAIN
        if name != "product_id"
    )
    partial_totals = lines.groupBy("product_id", *keys).agg(
        F.expr("sum(total_units_sold) FILTER (WHERE is_till) AS till_units"),
        F.expr("sum(total_units_sold) FILTER (WHERE NOT is_till) AS order_units"),
        F.expr("sum(daily_revenue) FILTER (WHERE NOT is_till) AS order_revenue"),
    )
    product_totals = (
        partial_totals.filter("till_units IS NOT NULL OR order_revenue IS NOT NULL")
        .groupBy("product_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("till_units", "order_units", "order_revenue")
            )
        )
    )
    valid_sales = product_totals.join(prices, "product_id", "left").filter(
        "till_units IS NOT NULL OR entries IS NOT NULL"
    )
    return valid_sales.fillna(0).selectExpr(
        "product_id",
        "till_units * price_total + order_revenue * entries AS daily_revenue",
        "till_units * greatest(entries, 1) + order_units * entries AS total_units_sold",
    )


def reconcile_sales(
    till_lines: DataFrame, order_messages: DataFrame, prices: DataFrame
) -> DataFrame:
    """Compute raw-to-silver row counts, units and revenue per channel and ingestion month in a single pass."""

    def flag_valid_lines(lines: DataFrame, feed: str, amount_expr: str) -> DataFrame:
        is_valid = passes_rules(DEFAULT_RULES[f"silver_{feed}"]).alias("is_valid")
        month = utc_month("ingested_at")
        return lines.select(
            month.alias("ingest_month"),
            "product_id",
            is_valid,
            "quantity",
            F.expr(f"{amount_expr} AS amount"),
        )

    till_channel = silver.CHANNELS["transactions"]
    stream_channel = silver.CHANNELS["orders"]
    lines_by_channel = {
        till_channel: flag_valid_lines(
            silver.parse_till_lines(till_lines), "transactions", "double(quantity)"
        ),
        stream_channel: flag_valid_lines(
            silver.parse_order_lines(order_messages), "orders", "total_amount"
        ),
    }
    totals = (
        union_with_label("order_channel", lines_by_channel)
        .groupBy("order_channel", "ingest_month", "product_id", "is_valid")
        .agg(
            F.count("*").alias("lines"),
            F.sum("quantity").alias("quantity"),
            F.sum("amount").alias("amount"),
        )
    )
    with_multipliers = totals.join(prices, "product_id", "left").selectExpr(
        "*",
        f"if(is_valid, coalesce(entries, int(order_channel = '{till_channel}')), 0) AS copies",
        f"if(is_valid, if(order_channel = '{till_channel}', price_total, entries), 0) AS worth",
    )
    return with_multipliers.groupBy("order_channel", "ingest_month").agg(
        F.expr("sum(lines) AS raw_rows"),
        F.expr("sum(if(copies = 0, lines, 0)) AS dropped_rows"),
        F.expr("sum(lines * greatest(copies - 1, 0)) AS extra_rows"),
        F.expr("sum(lines * copies) AS silver_rows"),
        F.expr("coalesce(sum(quantity * copies), 0) AS units"),
        F.expr("coalesce(sum(amount * worth), 0) AS revenue"),
    )
