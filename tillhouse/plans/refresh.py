"""Refresh the warehouse. Each table is built from persisted upstream tables, and every step is idempotent."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.operators.history import current_versions
from tillhouse.plans import bronze, gold, history, silver
from tillhouse.plans.orders import split_orders
from tillhouse.plans.writing import write_table
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources import schemas
from tillhouse.sources.feeds import Feeds
from tillhouse.sources.tables import BatchedStream
from tillhouse.streaming.running import await_queries
from tillhouse.telemetry.events import FlowMetrics, UpdateEventLog, job_id
from tillhouse.threads import run_concurrently
from tillhouse.warehouse import LAYER_BY_TABLE, TABLE_SPECS, Warehouse


def refresh_all(
    feeds: Feeds, warehouse: Warehouse, settings: Settings = DEFAULT_SETTINGS
) -> None:
    """Bring every bronze, silver and gold table up to date with the feeds.

    Cleansing is incremental: only new input is processed, and it is priced with the catalog as of this refresh.
    """
    log = UpdateEventLog(warehouse["flow_events"], refresh_job_id(warehouse))
    refresh_run = _RefreshRun(warehouse, settings, log)
    for build_layer in (
        partial(refresh_run.bronze, feeds),
        refresh_run.silver,
        refresh_run.gold,
    ):
        # Flush the log after each layer so that a killed run still records the layers it completed.
        with log:
            build_layer()


def refresh_job_id(warehouse: Warehouse) -> str:
    """Return the job ID that identifies this warehouse's refreshes in the event log."""
    return job_id(str(warehouse.folder))


class _RefreshRun:
    """Builds the tables of each layer concurrently and records each build as a flow in the event log."""

    def __init__(
        self, warehouse: Warehouse, settings: Settings, log: UpdateEventLog
    ) -> None:
        self.warehouse = warehouse
        self.settings = settings
        self.log = log

    def bronze(self, feeds: Feeds) -> None:
        streaming_feeds = [*schemas.CSV_COLUMNS, *schemas.PAYLOAD_FIELDS]
        run_concurrently(
            self.warehouse.spark,
            *(
                partial(self._write, f"bronze_{feed}", partial(feeds.stream, feed))
                for feed in streaming_feeds
            ),
            *(
                partial(self._load_collection, feeds, collection)
                for collection in schemas.COLLECTION_FIELDS
            ),
        )

    def silver(self) -> None:
        run_concurrently(
            self.warehouse.spark,
            self._products_and_sales,
            partial(self._rebuild, "silver_stores", silver.stores),
            partial(self._append, "silver_inventory", silver.inventory),
            *(
                partial(self._merge_exports, collection)
                for collection in schemas.COLLECTION_FIELDS
            ),
            self._merge_store_changes,
        )

    def gold(self) -> None:
        run_concurrently(
            self.warehouse.spark,
            partial(self._rebuild, "fact_sales", gold.fact_sales),
            partial(self._rebuild, "fact_inventory", gold.fact_inventory),
            partial(self._rebuild, "dim_customers", current_versions),
            partial(self._rebuild, "dim_products", current_versions),
            partial(self._rebuild, "dim_stores", current_versions),
            partial(self._rebuild, "dim_calendar", gold.dim_calendar),
        )

    def _load_collection(self, feeds: Feeds, collection: str) -> None:
        name = f"bronze_{collection}"
        exports_table = self.warehouse[f"{collection}_exports"]

        def load() -> FlowMetrics:
            bronze.ingest_exports(feeds.exports(collection), exports_table)
            return bronze.load_collection(
                exports_table.read(), collection, self.warehouse[name]
            )

        self._flow(name, load)

    def _products_and_sales(self) -> None:
        self._rebuild("silver_products", silver.products)
        run_concurrently(
            self.warehouse.spark,
            partial(self._write, "silver_transactions", self._priced_lines),
            partial(self._flow, "silver_orders", self._split_orders),
        )

    def _priced_lines(self) -> BatchedStream:
        return silver.stream_transactions(
            self.warehouse["bronze_transactions"].read_stream(),
            silver.catalog(self.warehouse.read("silver_products")),
        )

    def _split_orders(self) -> FlowMetrics:
        warehouse = self.warehouse
        rules = self.settings.rules["silver_orders"]
        messages = warehouse["bronze_orders"].read_stream()
        products = warehouse.read("silver_products")
        accepted_metrics, rejected_metrics = split_orders(
            messages, products, rules, warehouse
        )
        self._flow("order_quarantine", lambda: rejected_metrics)
        return accepted_metrics

    def _merge_exports(self, collection: str) -> None:
        name = f"scd2_{collection}"
        exports_table = self.warehouse[f"{collection}_exports"]
        table = self.warehouse[name]
        self._flow(
            name,
            lambda: FlowMetrics(
                history.update_history(exports_table.read(), collection, table).count()
            ),
        )

    def _merge_store_changes(self) -> None:
        table = self.warehouse["scd2_stores"]
        change_log = self.warehouse["store_changes"]

        def merge() -> FlowMetrics:
            await_queries(
                history.stream_store_history(
                    self.warehouse["bronze_stores"].read_stream(), change_log, table
                )
            )
            return FlowMetrics(table.read().count())

        self._flow("scd2_stores", merge)

    def _append(self, name: str, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Apply `transform` to the new rows of the table's first input and append the result."""
        self._write(
            name,
            lambda: transform(
                self.warehouse[TABLE_SPECS[name].inputs[0]].read_stream()
            ),
        )

    def _rebuild(self, name: str, transform: Callable[..., DataFrame]) -> None:
        """Apply `transform` to all rows of the table's inputs and overwrite the table with the result."""
        self._write(
            name, lambda: transform(*map(self.warehouse.read, TABLE_SPECS[name].inputs))
        )

    def _write(self, name: str, build_plan: Callable[[], DataFrame]) -> None:
        self._flow(
            name,
            lambda: write_table(
                build_plan(), self.warehouse[name], self.settings.rules.get(name)
            ),
        )

    def _flow(self, name: str, run: Callable[[], FlowMetrics]) -> None:
        dataset, *inputs = (
            f"{LAYER_BY_TABLE[table]}.{table}"
            for table in [name, *TABLE_SPECS[name].inputs]
        )
        self.log.run_flow(dataset, inputs, run)
