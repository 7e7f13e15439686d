"""Silver layer transformations that cast and enrich rows before quality rules are applied.

The rules come from the settings and are applied on write. Sales streams are cleansed per micro-batch so that the
catalog join can detect skewed product keys in each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import whole_number
from tillhouse.functions.times import cell_instant, till_instant, utc_date
from tillhouse.operators.latest import latest_per_key
from tillhouse.operators.lookup import Lookup, sampled
from tillhouse.plans import bronze
from tillhouse.sources import schemas
from tillhouse.sources.tables import BatchedStream

# The `order_channel` value for each sales feed.
CHANNELS = {"transactions": "POS_STORE", "orders": "STREAM"}

CATALOG_COLUMNS = ("product_name", "product_brand", "product_retail_price")

ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "store_id",
    "product_id",
    "quantity",
    "unit_price",
    "total_amount",
    "order_date",
    "stock_date",
    "event_timestamp",
    *CATALOG_COLUMNS,
    "ingested_at",
)


def stores(store_rows: DataFrame, regions: DataFrame) -> DataFrame:
    """Enrich every ingested store row with its sales district and region. Duplicate region rows fan out the join."""
    region_lookup = Lookup(
        regions.select("region_id", "sales_district", "sales_region"), "region_id"
    )
    return region_lookup.join(store_rows, "left").select(
        *schemas.CSV_COLUMNS["stores"],
        "sales_district",
        "sales_region",
        *schemas.INGESTION_FIELDS,
    )


def products(typed_products: DataFrame) -> DataFrame:
    """Select the silver columns of the product documents without deduplicating by product ID."""
    return typed_products.select("doc_id", *schemas.PRODUCT_FIELDS, "snapshot_at")


def catalog(cleansed_products: DataFrame) -> Lookup:
    """Build the product lookup used to enrich sales."""
    return Lookup(
        cleansed_products.select("product_id", *CATALOG_COLUMNS), "product_id"
    )


def unique_catalog(cleansed_products: DataFrame) -> Lookup:
    """Build a `catalog` with only the latest entry per product, so that joins do not duplicate sales."""
    return catalog(latest_per_key(cleansed_products, ["product_id"], ["doc_id"]))


def transactions(till_lines: DataFrame, catalog: Lookup) -> DataFrame:
    """Price till (POS) lines from the catalog, since the feed includes no price.

    Lines for unknown products are kept with a `total_amount` of 0. The feed has no order ID either, so a synthetic one
    is built from the customer, product and date.
    """
    date_key = F.date_format(utc_date("order_date"), "yyyyMMdd")
    separator = F.lit("-")
    return catalog.join(parse_till_lines(till_lines), "left").select(
        F.concat(
            F.lit("TXN"),
            separator,
            "customer_id",
            separator,
            "product_id",
            separator,
            date_key,
        ).alias("order_id"),
        "customer_id",
        "store_id",
        "product_id",
        "order_date",
        "stock_date",
        "quantity",
        F.col("product_retail_price").alias("unit_price"),
        F.expr("quantity * coalesce(product_retail_price, 0) AS total_amount"),
        F.lit(CHANNELS["transactions"]).alias("order_channel"),
        "product_name",
        "product_brand",
        "ingested_at",
    )


def stream_transactions(till_lines: DataFrame, catalog: Lookup) -> BatchedStream:
    """Apply `transactions` to each micro-batch of a stream."""
    projected = till_lines.select(*schemas.CSV_COLUMNS["transactions"], "ingested_at")
    return BatchedStream(projected, lambda batch: transactions(batch, catalog))


def get_sold_lines(till_lines: DataFrame) -> DataFrame:
    """Return parsed till lines with a product ID and a positive quantity.

    The lines are not joined to the catalog for pricing, so each appears exactly once.
    """
    return parse_till_lines(till_lines).filter(
        "quantity > 0 AND product_id IS NOT NULL"
    )


def orders(messages: DataFrame, catalog: Lookup) -> DataFrame:
    """Return streamed order lines for products in the catalog, valued at the price charged."""
    return catalog.join(
        parse_order_lines(messages), sample=lambda: parse_order_lines(sampled(messages))
    ).select(*ORDER_COLUMNS)


def inventory(messages: DataFrame) -> DataFrame:
    """Parse inventory messages and standardize their column names."""
    return bronze.parse_messages(messages, "inventory").withColumnsRenamed(
        {
            "stock_level": "stock_on_hand",
            "reorder_threshold": "reorder_level",
            "event_timestamp": "last_updated",
        }
    )


def parse_till_lines(till_lines: DataFrame) -> DataFrame:
    """Parse the `order_date` and integer `quantity` of till lines. Invalid values become null."""
    parsed_columns = {
        "order_date": cell_instant("transaction_date"),
        "quantity": whole_number("quantity"),
    }
    return till_lines.withColumns(parsed_columns)


def parse_order_lines(messages: DataFrame) -> DataFrame:
    """Parse order messages. `order_date` is the transaction time, falling back to event time, then ingestion time."""
    order_date = F.coalesce(
        till_instant("transaction_date"), "event_timestamp", "ingested_at"
    )
    amount = F.expr("quantity * unit_price")
    return bronze.with_payload(messages, "orders").withColumns(
        {"order_date": order_date, "total_amount": amount}
    )
