"""Extract master data keys for downstream systems that reference existing stores, dates, customers and products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.payloads import with_json_fields
from tillhouse.operators.stacking import union_with_label
from tillhouse.plans import bronze
from tillhouse.plans.model import Tables, open_tables
from tillhouse.settings import DEFAULT_SETTINGS, Settings

# Fallback for products whose retail price is null or zero.
DEFAULT_PRICE = 2.5


def reference_keys(tables: Tables) -> DataFrame:
    """Return the distinct store IDs, dates, customer IDs and product IDs (with prices) from the raw master data.

    Documents without a business key fall back to their `id` field, then to the source database's document ID.
    """

    def select_keys(
        df: DataFrame, key_expr: str, price_expr: str = "NULL"
    ) -> DataFrame:
        return df.selectExpr(
            f"trim({key_expr}) AS key_value", f"double({price_expr}) AS unit_price"
        )

    def select_doc_keys(
        collection: str, id_field: str, price_expr: str = "NULL"
    ) -> DataFrame:
        fields = {id_field: "string", "id": "string", "product_retail_price": "double"}
        parsed_df = with_json_fields(
            bronze.get_latest_export(tables[f"{collection}_exports"]),
            "doc_json",
            fields,
        )
        return select_keys(
            parsed_df,
            f"coalesce(nullif({id_field}, ''), nullif(id, ''), doc_id)",
            price_expr,
        )

    keys_by_kind = {
        "store": select_keys(tables["bronze_stores"], "store_id"),
        "date": select_keys(tables["bronze_calendar"], "calendar_date"),
        "customer": select_doc_keys("customers", "customer_id"),
        "product": select_doc_keys(
            "products",
            "product_id",
            f"coalesce(nullif(product_retail_price, 0), {DEFAULT_PRICE})",
        ),
    }
    return (
        union_with_label("key_kind", keys_by_kind)
        .filter("key_value IS NOT NULL")
        .distinct()
    )


def run_reference_keys(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the distinct store, date, customer and product keys from the raw master data."""
    return reference_keys(open_tables(spark, location, settings))
