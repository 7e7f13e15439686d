"""The tables that reports read, either stored in a warehouse or derived on the fly from archived feeds."""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.history import current_versions
from tillhouse.operators.latest import max_timestamp
from tillhouse.operators.lookup import Lookup, sampled
from tillhouse.operators.quality import passes_rules
from tillhouse.plans import bronze, direct, gold, history, silver
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.archive import FEED_TABLES, Archive
from tillhouse.sources.files import StoragePath
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse import Warehouse


def open_tables(
    spark: SparkSession, location: object, settings: Settings = DEFAULT_SETTINGS
) -> Tables:
    """Open the tables at `location`, which may be a warehouse or an archive."""
    root = StoragePath(spark, location)
    if not root.exists():
        raise FileNotFoundError(f"there is no warehouse or archive at {root}")
    if (root / "bronze").exists() or (root / "audit").exists():
        return StoredTables(Warehouse(spark, location), settings)
    return DerivedTables(Archive(spark, location), settings)


class Tables(ABC):
    """Access to warehouse tables by name, scoped to a single report."""

    settings: Settings

    # Whether cleansed sales can be derived from the raw feeds with `tillhouse.plans.direct`.
    derives_sales_directly = False

    @abstractmethod
    def __getitem__(self, name: str) -> DataFrame:
        """Return the named table from `warehouse.LAYERS`."""

    @abstractmethod
    def sales(self) -> DataFrame:
        """Return the keys and additive measures of `fact_sales`. Keys may repeat, so callers must aggregate."""

    @abstractmethod
    def afresh(self) -> Tables:
        """Return a new instance that reads the current data. This instance keeps its cached catalog."""

    def product_sales(self) -> DataFrame:
        """Return `sales` for reports that only need the `product_id` key."""
        return self.sales()

    def sales_with_revenue(self) -> DataFrame:
        """Return revenue and units as in `product_sales`, counting only fact rows with non-null revenue."""
        return self["fact_sales"].filter("daily_revenue IS NOT NULL")

    def recent_sales(self) -> DataFrame:
        """Return `sales` rows that are cheap to read and likely to include the latest sales."""
        return self.sales()

    def for_parsing(self, name: str) -> DataFrame:
        """Return a raw table or log with enough partitions for a report that parses every row."""
        return self[name]

    def for_rereading(self, name: str) -> DataFrame:
        """Return a materialized table for a report that scans it more than once."""
        return self[name]

    def current(self, entity: str) -> DataFrame:
        """Return the current "customers", "products" or "stores" without `effective_from`."""
        return self[f"dim_{entity}"].drop("effective_from")

    @cached_property
    def catalog(self) -> Lookup:
        """The lookup of cleansed products used to price sales."""
        return silver.catalog(self["silver_products"])

    @cached_property
    def unique_catalog(self) -> Lookup:
        """The catalog lookup, deduplicated to one entry per product."""
        return silver.unique_catalog(self["silver_products"])

    def unchecked(self, name: str) -> DataFrame:
        """Return the rows of a silver table before its own quality rules are applied."""
        match name:
            case "silver_stores":
                return silver.stores(self["bronze_stores"], self["bronze_regions"])
            case "silver_products":
                return silver.products(self["bronze_products"])
            case "silver_orders":
                return silver.orders(self.for_parsing("bronze_orders"), self.catalog)
            case "silver_inventory":
                return silver.inventory(self.for_parsing("bronze_inventory"))
            case "silver_transactions":
                return silver.transactions(
                    self.for_parsing("bronze_transactions"), self.catalog
                )
        raise KeyError(name)

    def sale_lines(self, till_lines: DataFrame, order_messages: DataFrame) -> DataFrame:
        """Compute line-level fact measures from raw sales using the current catalog and quality rules."""
        rules = self.settings.rules
        raw_feeds = (till_lines, order_messages)
        if direct.has_default_sales_rules(rules):
            lines = direct.unpriced_sales(*raw_feeds)
            return direct.apply_prices(
                self._prices.join(
                    lines,
                    "left",
                    lambda: direct.unpriced_sales(*map(sampled, raw_feeds)),
                )
            )
        return gold.sale_lines(
            silver.transactions(till_lines, self.catalog).filter(
                passes_rules(rules["silver_transactions"])
            ),
            silver.orders(order_messages, self.catalog).filter(
                passes_rules(rules["silver_orders"])
            ),
        )

    @cached_property
    def _prices(self) -> Lookup:
        return Lookup(direct.price_list(self["silver_products"]), "product_id")


class StoredTables(Tables):
    """Tables persisted in the warehouse by the last refresh."""

    def __init__(
        self, warehouse: Warehouse, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        self.warehouse = warehouse
        self.settings = settings

    def __getitem__(self, name: str) -> DataFrame:
        return self.warehouse.read(name)

    def sales(self) -> DataFrame:
        return self["fact_sales"]

    def afresh(self) -> Tables:
        return StoredTables(self.warehouse, self.settings)


class DerivedTables(Tables):
    """Lazy query plans for the tables an initial refresh would build, so a report computes only what it uses."""

    def __init__(self, archive: Archive, settings: Settings = DEFAULT_SETTINGS) -> None:
        self.archive = archive
        self.settings = settings
        self.derives_sales_directly = direct.has_default_sales_rules(settings.rules)
        self._plans: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._plans:
            self._plans[name] = self._plan(name)
        return self._plans[name]

    def sales(self) -> DataFrame:
        # The fact has nearly one row per line, so pre-aggregating would add a shuffle for no gain.
        return self.sale_lines(
            self.for_parsing("bronze_transactions"), self.for_parsing("bronze_orders")
        )

    def afresh(self) -> Tables:
        return DerivedTables(self.archive, self.settings)

    def product_sales(self) -> DataFrame:
        if not self.derives_sales_directly:
            return self.sales()
        unpriced = direct.unpriced_sales(
            self["bronze_transactions"], self.for_parsing("bronze_orders")
        )
        return direct.aggregate_by_product(
            unpriced, direct.price_list(self["silver_products"])
        )

    def sales_with_revenue(self) -> DataFrame:
        if not self.derives_sales_directly:
            return super().sales_with_revenue()
        raw_feeds = self.for_parsing("bronze_transactions"), self.for_parsing(
            "bronze_orders"
        )
        return direct.sales_with_revenue(
            *raw_feeds, direct.price_list(self["silver_products"])
        )

    def recent_sales(self) -> DataFrame:
        lines = self["bronze_transactions"]
        last_load = lines.filter(
            F.col("ingested_at") == F.lit(max_timestamp(lines, "ingested_at"))
        )
        return self.sale_lines(last_load, self["bronze_orders"].limit(0))

    def for_parsing(self, name: str) -> DataFrame:
        return self.archive.read_spread(
            FEED_TABLES.get(name.removeprefix("bronze_"), name)
        )

    def for_rereading(self, name: str) -> DataFrame:
        return materialize(self[name])

    def current(self, entity: str) -> DataFrame:
        # The latest load contains every attribute, so there is no need to build the dimension's SCD2 history.
        if entity == "stores":
            return history.current_stores(self["bronze_stores"])
        return history.deduplicate_documents(self[f"bronze_{entity}"], entity).select(
            *history.ENTITIES[entity].columns
        )

    def _plan(self, name: str) -> DataFrame:
        match name.split("_"):
            case [collection, "exports"]:
                return self.archive.exports(collection)
            case ["bronze", "customers" | "products" as collection]:
                return bronze.parse_documents(
                    bronze.get_latest_export(self.archive.exports(collection)),
                    collection,
                )
            case ["bronze", feed]:
                return self.archive.read(FEED_TABLES[feed])
            case ["silver", _]:
                return self.unchecked(name).filter(
                    passes_rules(self.settings.rules[name])
                )
            case ["scd2", "stores"]:
                return history.store_history(self["bronze_stores"])
            case ["scd2", collection]:
                return history.build_history(
                    self.archive.exports(collection), collection
                )
            case ["dim", "calendar"]:
                return gold.dim_calendar(self["bronze_calendar"])
            case ["dim", entity]:
                return current_versions(self[f"scd2_{entity}"])
            case ["fact", "sales"]:
                return gold.sales_from_totals(gold.aggregate_sales(self.sales()))
            case ["fact", "inventory"]:
                return gold.fact_inventory(self["silver_inventory"])
        return self.archive.read(name)
