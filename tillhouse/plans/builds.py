"""Build a single table from archived feeds, using the same code as the daily job, and return the written table.

Tables are written under `builds` at the configured location, or to scratch space if none is set. A rerun overwrites
the table or, for streaming and merge targets, processes only new data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import bronze, history, silver
from tillhouse.plans.model import DerivedTables
from tillhouse.plans.orders import split_orders
from tillhouse.plans.writing import write_table
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.archive import Archive
from tillhouse.sources.tables import BatchedStream
from tillhouse.warehouse import Warehouse


def run_bronze_customers(
    spark: SparkSession, archive_path: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load the latest export of the customer collection as typed columns."""
    return _BuildContext(spark, archive_path, settings).load_collection("customers")


def run_bronze_products(
    spark: SparkSession, archive_path: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load the latest export of the product collection as typed columns."""
    return _BuildContext(spark, archive_path, settings).load_collection("products")


def run_bronze_orders_parsed(
    spark: SparkSession, archive_path: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Parse every message in the order topic into typed columns, without cleansing."""
    context = _BuildContext(spark, archive_path, settings)
    return context.write(
        "parsed_orders",
        bronze.parse_messages(context.archive.stream("orders"), "orders"),
    )


def run_bronze_inventory_parsed(
    spark: SparkSession, archive_path: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Parse every message in the inventory topic into typed columns, without cleansing."""
    context = _BuildContext(spark, archive_path, settings)
    return context.write(
        "parsed_inventory",
        bronze.parse_messages(context.archive.stream("inventory"), "inventory"),
    )


def run_csv_rescued_cells(
    spark: SparkSession, archive_path: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the POS feed as a typed table, and count the cells rescued after failing to parse."""
    context = _BuildContext(spark, archive_path, settings)
    typed_df = bronze.cast_with_rescue(
        context.tables.for_parsing("bronze_transactions")
    )
    return bronze.count_rescued_cells(context.write("typed_transactions", typed_df))


def run_silver_stores(
    spark: SparkSession, archive_path: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the silver table of stores that have an ID, with their district and territory."""
    context = _BuildContext(spark, archive_path, settings)
    return context.write("silver_stores", context.tables.unchecked("silver_stores"))


def run_silver_products(
    spark: SparkSession, archive_path: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the silver table of current products that have an ID and a positive price."""
    context = _BuildContext(spark, archive_path, settings)
    return context.write("silver_products", context.tables.unchecked("silver_products"))


def run_silver_orders(
    spark: SparkSession, archive_path: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cleanse the order stream and join it to the product catalog."""
    return _BuildContext(spark, archive_path, settings).split_orders("silver_orders")


def run_silver_inventory(
    spark: SparkSession, archive_path: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load the stream of inventory readings, dropping those without a valid stock level."""
    context = _BuildContext(spark, archive_path, settings)
    return context.write(
        "silver_inventory", silver.inventory(context.archive.stream("inventory"))
    )


def run_silver_transactions(
    spark: SparkSession, archive_path: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cleanse the stream of POS lines and price them from the product catalog."""
    context = _BuildContext(spark, archive_path, settings)
    pos_lines = context.archive.stream("transactions")
    return context.write(
        "silver_transactions",
        silver.stream_transactions(pos_lines, context.tables.catalog),
    )


def run_order_quarantine(
    spark: SparkSession, archive_path: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Split the order stream into the silver and quarantine tables, and return the quarantine table."""
    return _BuildContext(spark, archive_path, settings).split_orders("order_quarantine")


def run_scd2_customers(
    spark: SparkSession, archive_path: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the SCD2 customer history by backfilling earlier exports, then merging the latest."""
    return _BuildContext(spark, archive_path, settings).merge_history("customers")


def run_scd2_products(
    spark: SparkSession, archive_path: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the SCD2 history of prices, costs and brands by backfilling earlier exports, then merging the latest."""
    return _BuildContext(spark, archive_path, settings).merge_history("products")


def run_customer_change_feed(
    spark: SparkSession, archive_path: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the change feed of inserts, updates and deletes between consecutive customer exports."""
    context = _BuildContext(spark, archive_path, settings)
    return history.append_changes(
        context.archive.exports("customers"),
        "customers",
        context.warehouse["customer_changes"],
    )


def run_fact_sales(
    spark: SparkSession, archive_path: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate daily sales by store, product and customer."""
    return _BuildContext(spark, archive_path, settings).replace("fact_sales")


def run_fact_inventory(
    spark: SparkSession, archive_path: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sum inventory readings by store and product, and flag low stock."""
    return _BuildContext(spark, archive_path, settings).replace("fact_inventory")


def run_dim_customers(
    spark: SparkSession, archive_path: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the customer dimension from the current version of each customer."""
    return _BuildContext(spark, archive_path, settings).replace("dim_customers")


def run_dim_products(
    spark: SparkSession, archive_path: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the product dimension from the current version of each product, regardless of price."""
    return _BuildContext(spark, archive_path, settings).replace("dim_products")


def run_dim_stores(
    spark: SparkSession, archive_path: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the store dimension from the current version of each store."""
    return _BuildContext(spark, archive_path, settings).replace("dim_stores")


def run_dim_calendar(
    spark: SparkSession, archive_path: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the calendar dimension from the unmodified calendar feed."""
    return _BuildContext(spark, archive_path, settings).replace("dim_calendar")


class _BuildContext:
    """The source archive and target warehouse for a single build."""

    def __init__(
        self, spark: SparkSession, archive_path: str, settings: Settings
    ) -> None:
        self.archive = Archive(spark, archive_path)
        self.tables = DerivedTables(self.archive, settings)
        self.warehouse = Warehouse.beside(spark, settings)

    def write(self, name: str, rows: DataFrame | BatchedStream) -> DataFrame:
        write_table(rows, self.warehouse[name], self.tables.settings.rules.get(name))
        return self.warehouse.read(name)

    def split_orders(self, name: str) -> DataFrame:
        rules = self.tables.settings.rules["silver_orders"]
        split_orders(
            self.archive.stream("orders"),
            self.tables["silver_products"],
            rules,
            self.warehouse,
        )
        return self.warehouse.read(name)

    def replace(self, name: str) -> DataFrame:
        return self.warehouse[name].replace(self.tables[name])

    def load_collection(self, collection: str) -> DataFrame:
        table = self.warehouse[f"bronze_{collection}"]
        bronze.load_collection(self.archive.exports(collection), collection, table)
        return table.read().drop("ingested_at")

    def merge_history(self, collection: str) -> DataFrame:
        exports = self.archive.exports(collection)
        table = self.warehouse[f"scd2_{collection}"]
        export_times = bronze.list_export_times(exports)
        history.merge_exports(exports, export_times[:-1], collection, table)
        history.merge_exports(exports, export_times, collection, table)
        return table.read()
