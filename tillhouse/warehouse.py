"""Definitions of and access to an environment's warehouse tables, stored at `<location>/<layer>/<table>`."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.settings import Settings
from tillhouse.sources.files import StoragePath
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.tables import (
    LogTable,
    MergedTable,
    SnapshotTable,
    StreamTable,
    Table,
)
from tillhouse.telemetry.audit import AuditTable

# Partition names for SCD2 history tables.
OPEN, CLOSED = "open", "closed"


@dataclass(frozen=True)
class TableSpec:
    """A table's storage type, description and upstream tables.

    A `supporting` table is for internal job use, repairs or on-demand use, and is not part of the data model.
    """

    kind: Callable[[SparkSession, object], Table]
    description: str
    inputs: Sequence[str] = ()
    supporting: bool = False


def history_table(spark: SparkSession, path: object) -> MergedTable:
    """Return an SCD2 table partitioned into immutable closed versions and open versions that each export replaces."""
    return MergedTable(spark, path, F.when(F.isnull("end_at"), OPEN).otherwise(CLOSED))


def change_table(spark: SparkSession, path: object) -> MergedTable:
    """Return a change table with one partition per export, keyed by snapshot time in epoch microseconds."""
    return MergedTable(spark, path, F.unix_micros("snapshot_at"))


_supporting_spec = partial(TableSpec, supporting=True)

LAYERS: dict[str, dict[str, TableSpec]] = {
    "bronze": {
        "bronze_transactions": TableSpec(LogTable, "Till lines as delivered."),
        "bronze_stores": TableSpec(
            LogTable, "Every delivered row of the store master."
        ),
        "bronze_regions": TableSpec(
            LogTable, "Sales districts and territories as delivered."
        ),
        "bronze_calendar": TableSpec(LogTable, "Trading days as delivered."),
        "bronze_returns": TableSpec(LogTable, "Returned goods as delivered."),
        "bronze_orders": TableSpec(
            StreamTable, "The messages of the order topic, unparsed."
        ),
        "bronze_inventory": TableSpec(
            StreamTable, "The messages of the inventory topic, unparsed."
        ),
        "bronze_customers": TableSpec(
            SnapshotTable, "The newest customer export, typed.", ["customers_exports"]
        ),
        "bronze_products": TableSpec(
            SnapshotTable, "The newest product export, typed.", ["products_exports"]
        ),
        "customers_exports": _supporting_spec(
            LogTable, "Every export of the customer collection, as JSON."
        ),
        "products_exports": _supporting_spec(
            LogTable, "Every export of the product collection, as JSON."
        ),
        "parsed_orders": _supporting_spec(
            StreamTable, "Order payloads as typed columns.", ["bronze_orders"]
        ),
        "parsed_inventory": _supporting_spec(
            StreamTable, "Shelf payloads as typed columns.", ["bronze_inventory"]
        ),
        "typed_transactions": _supporting_spec(
            SnapshotTable,
            "Till lines typed, with the cells that don't fit set aside.",
            ["bronze_transactions"],
        ),
    },
    "silver": {
        "silver_stores": TableSpec(
            SnapshotTable,
            "Store rows with their district and territory.",
            ["bronze_stores", "bronze_regions"],
        ),
        "silver_products": TableSpec(
            SnapshotTable,
            "The products that sales are priced from.",
            ["bronze_products"],
        ),
        "silver_orders": TableSpec(
            LogTable,
            "Valid streamed order lines for known products.",
            ["bronze_orders", "silver_products"],
        ),
        "silver_inventory": TableSpec(
            StreamTable, "Shelf readings with a usable level.", ["bronze_inventory"]
        ),
        "silver_transactions": TableSpec(
            LogTable,
            "Valid till lines, priced when they arrived.",
            ["bronze_transactions", "silver_products"],
        ),
        "scd2_customers": TableSpec(
            history_table, "Every version of every customer.", ["customers_exports"]
        ),
        "scd2_products": TableSpec(
            history_table,
            "Every price, cost and brand of a product.",
            ["products_exports"],
        ),
        "scd2_stores": TableSpec(
            SnapshotTable, "Every version of every store.", ["bronze_stores"]
        ),
        "store_changes": _supporting_spec(
            LogTable, "One row per store and load.", ["bronze_stores"]
        ),
        "customer_changes": _supporting_spec(
            change_table, "What each customer export changed.", ["customers_exports"]
        ),
        "order_quarantine": _supporting_spec(
            LogTable,
            "Rejected order messages with their reasons.",
            ["bronze_orders", "silver_products"],
        ),
    },
    "gold": {
        "fact_sales": TableSpec(
            partial(SnapshotTable, sort_by="order_date"),
            "Sales per store, product, customer and day.",
            ["silver_transactions", "silver_orders"],
        ),
        "fact_inventory": TableSpec(
            SnapshotTable,
            "Summed readings per store and product.",
            ["silver_inventory"],
        ),
        "dim_customers": TableSpec(
            SnapshotTable, "The current customers.", ["scd2_customers"]
        ),
        "dim_products": TableSpec(
            SnapshotTable, "The current products.", ["scd2_products"]
        ),
        "dim_stores": TableSpec(SnapshotTable, "The current stores.", ["scd2_stores"]),
        "dim_calendar": TableSpec(
            SnapshotTable, "The trading days.", ["bronze_calendar"]
        ),
        "customer_sketches": _supporting_spec(
            SnapshotTable, "A sketch of each store's monthly customers.", ["fact_sales"]
        ),
    },
    "audit": {
        "audit_logs": TableSpec(
            AuditTable, "The starts, outcomes and failures of all jobs."
        ),
        "flow_events": TableSpec(
            LogTable, "What each refresh reported about each table."
        ),
        "user_region_mapping": TableSpec(
            SnapshotTable, "The territories that each user is limited to."
        ),
    },
}

TABLE_SPECS = {
    name: spec for tables in LAYERS.values() for name, spec in tables.items()
}
LAYER_BY_TABLE = {name: layer for layer, tables in LAYERS.items() for name in tables}


class Warehouse:
    """Provides access to tables by name, e.g. `warehouse["fact_sales"]`. Tables are created on first write."""

    def __init__(self, spark: SparkSession, location: object) -> None:
        self.spark = spark
        self.folder = StoragePath(spark, location)
        self._tables = {
            name: spec.kind(spark, self.folder / LAYER_BY_TABLE[name] / name)
            for name, spec in TABLE_SPECS.items()
        }

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty temporary warehouse that lasts for the lifetime of the application."""
        return cls(spark, create_scratch_folder(spark))

    @classmethod
    def of(cls, spark: SparkSession, settings: Settings) -> Warehouse:
        """Return the environment's warehouse, or a scratch warehouse if no location is configured."""
        return (
            cls(spark, settings.location) if settings.location else cls.scratch(spark)
        )

    @classmethod
    def beside(cls, spark: SparkSession, settings: Settings) -> Warehouse:
        """Return a warehouse for standalone table builds, isolated from the daily job's tables."""
        return (
            cls(spark, f"{settings.location}/builds")
            if settings.location
            else cls.scratch(spark)
        )

    def __getitem__(self, name: str):
        return self._tables[name]

    def read(self, name: str) -> DataFrame:
        return self[name].read()
