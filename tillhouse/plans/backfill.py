"""Backfill sales from archived feeds, reproducing what the refresh would have built over time.

A single refresh over the whole archive would price years of POS lines with today's catalog. A backfill instead runs
one update per product export, each processing only the input that had arrived by then.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import from_micros, month_start
from tillhouse.operators.lookup import Lookup
from tillhouse.operators.quality import passes_rules
from tillhouse.operators.stacking import union_with_label
from tillhouse.plans import bronze, gold, silver
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.archive import Archive
from tillhouse.sources.files import decode_uri
from tillhouse.sources.scratch import temporary_steps
from tillhouse.sources.spreading import rebalance_filtered_scan
from tillhouse.sources.tables import LogTable, MergedTable, SnapshotTable
from tillhouse.streaming.running import await_queries
from tillhouse.threads import run_concurrently
from tillhouse.warehouse import Warehouse

_INPUT_TABLES = ("pos_transactions", "order_messages")

# Sentinel cutoff that includes all remaining rows, regardless of ingestion time.
_NO_CUTOFF = 2**63


class _ArchivedFiles:
    """A subset of an archived table's files. `spans` maps each file to its minimum and maximum ingestion time."""

    def __init__(self, archive: Archive, table: str, paths: list[str]) -> None:
        self._read = partial(archive.read_files, table)
        micros = F.unix_micros("ingested_at")
        by_file = (
            self._read(paths)
            .select("_metadata.file_path", "ingested_at")
            .groupBy("file_path")
        )
        bounds = by_file.agg(
            F.min(micros).alias("first"),
            F.when(F.every(micros.isNotNull()), F.max(micros)).alias("last"),
        )
        file_stats = bounds.select(decode_uri("file_path"), "first", "last").collect()
        self.spans = {
            path: [_NO_CUTOFF if time is None else time for time in span]
            for path, *span in file_stats
        }

    def between(self, start: int | None, end: int) -> DataFrame:
        """Return the rows ingested in (`start`, `end`]. Files outside the range are pruned, so all cores get work."""
        paths = [
            path
            for path, (first, last) in self.spans.items()
            if first <= end and (start is None or start < last)
        ]
        df = self._read(paths).filter(_arrived_by(end))
        return rebalance_filtered_scan(
            df if start is None else df.filter(~_arrived_by(start))
        )


class SalesBackfill:
    """Maintains the product, silver and fact tables of a backfill under `path`.

    A file stream delivers each input file once, in micro-batches. A late-arriving file is therefore processed regardless
    of its ingestion times, and its rows are priced as in a fresh run. Every write records a high-water mark of its batch
    ID and the ingestion time it covers within that batch, so an interrupted backfill resumes without duplicating rows.
    """

    def __init__(
        self, spark: SparkSession, path: object, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        self.spark = spark
        self.rules = settings.rules
        self.products = SnapshotTable(spark, f"{path}/silver_products")
        self.sales = {
            name: LogTable(spark, f"{path}/{name}")
            for name in ("silver_transactions", "silver_orders")
        }
        month = month_start("order_date")
        self.totals = MergedTable(
            spark, f"{path}/fact_sales", month, gold.fact_totals, sort_by="order_date"
        )

    def catch_up(self, archive: Archive) -> DataFrame:
        """Run the updates for all unprocessed files, and return the sales fact table."""
        exports = archive.exports("products")
        export_times = bronze.list_export_times(exports)
        if not self.totals.exists():
            self.totals.create(gold.totals_schema())
        files = union_with_label(
            "input", {table: archive.new_files(table) for table in _INPUT_TABLES}
        )
        await_queries(
            self.totals.feed(files, partial(self._take, archive, exports, export_times))
        )
        if self.products.mark != (latest_export_time := max(export_times, default=0)):
            self.products.replace(
                self._products_of(exports, latest_export_time), mark=latest_export_time
            )
        return gold.sales_from_totals(self.totals.read())

    def _take(
        self,
        archive: Archive,
        exports: DataFrame,
        export_times: list[int],
        files_df: DataFrame,
        batch_id: int,
    ) -> None:
        """Run the updates that cover a batch of files. Rows ingested after the latest export are priced from that export."""
        files = files_df.collect()
        inputs = [
            _ArchivedFiles(
                archive, table, [row.path for row in files if row.input == table]
            )
            for table in _INPUT_TABLES
        ]
        ingestion_times = [
            time for source in inputs for span in source.spans.values() for time in span
        ]
        if not ingestion_times:
            return
        min_time = min(ingestion_times)
        max_time = max(ingestion_times)
        times_in_range = [time for time in export_times if min_time <= time < max_time]
        final_export_time = next(
            (time for time in export_times if time >= max_time),
            max(export_times, default=0),
        )
        for export_time, cutoff in [
            *zip(times_in_range, times_in_range),
            (final_export_time, _NO_CUTOFF),
        ]:
            if not self.totals.has_reached([batch_id, cutoff]):
                self._update(
                    *inputs,
                    self._products_of(exports, export_time),
                    export_time,
                    [batch_id, cutoff],
                )

    @temporary_steps()
    def _update(
        self,
        pos_lines: _ArchivedFiles,
        order_messages: _ArchivedFiles,
        products: DataFrame,
        export_time: int,
        mark: list[int],
    ) -> None:
        """Price a batch's unprocessed rows up to the high-water `mark`, and merge their totals into the fact table.

        Appended rows are never repriced, and orders dropped for an unknown product are not reprocessed.
        """
        (batch_id, cutoff), catalog = mark, silver.catalog(products)

        def append_new_rows(
            name: str,
            cleanse: Callable[[DataFrame, Lookup], DataFrame],
            source: _ArchivedFiles,
        ) -> DataFrame:
            table, prefix = self.sales[name], f"{batch_id}_"
            processed_cutoffs = [
                int(label.removeprefix(prefix))
                for label in table.labels()
                if label.startswith(prefix)
            ]
            cleansed = cleanse(
                source.between(max(processed_cutoffs, default=None), cutoff), catalog
            )
            table.append(
                cleansed.filter(passes_rules(self.rules[name])), f"{prefix}{cutoff}"
            )
            return table.read(f"{prefix}{cutoff}")

        _, transactions, orders = run_concurrently(
            self.spark,
            lambda: self.products.replace(products, mark=export_time),
            lambda: append_new_rows(
                "silver_transactions", silver.transactions, pos_lines
            ),
            lambda: append_new_rows("silver_orders", silver.orders, order_messages),
        )
        self.totals.merge(gold.fact_totals(gold.sale_lines(transactions, orders)), mark)

    def _products_of(self, exports: DataFrame, export_time: int) -> DataFrame:
        documents = bronze.parse_documents(
            exports.filter(bronze.is_snapshot_in([export_time])), "products"
        )
        return silver.products(documents).filter(
            passes_rules(self.rules["silver_products"])
        )


def _arrived_by(cutoff: int) -> Column:
    ingested_at = F.col("ingested_at")
    return (
        F.lit(True)
        if cutoff == _NO_CUTOFF
        else ingested_at.isNotNull() & (ingested_at <= from_micros(cutoff))
    )


def run_incremental_refresh(
    spark: SparkSession, archive_path: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the sales fact table, pricing each line from the catalog of the update in which it arrived."""
    backfill = SalesBackfill(
        spark, Warehouse.beside(spark, settings).folder / "backfill", settings
    )
    return backfill.catch_up(Archive(spark, archive_path))
