"""Export per-product metrics to CSV for market benchmarking and validate the file by reading it back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans.model import open_tables
from tillhouse.reports.sales import product_totals
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import CsvExport
from tillhouse.warehouse import Warehouse

METRIC_COLUMNS = ("product_retail_price", "product_cost", "revenue")

# Output directory, relative to the warehouse root.
EXPORT_DIR = "exports/product_figures"


def product_figures(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Return the price, cost and revenue of each current product."""
    joined_df = products.join(product_totals(sales), "product_id", "left")
    return joined_df.select("product_id", *METRIC_COLUMNS).fillna({"revenue": 0.0})


def export_per_product(
    rows: DataFrame, products: DataFrame, export: CsvExport
) -> DataFrame:
    """Overwrite the export and return the data read back. Raise if its row count differs from the product count."""
    # A single task has to read the whole file, so materialize the result to avoid rereading it.
    exported_df = materialize(export.replace(rows))
    row_count = exported_df.count()
    expected_count = products.count()
    if row_count != expected_count:
        raise RuntimeError(
            f"{export.current_folders()[0]} has {row_count} lines for {expected_count} products"
        )
    return exported_df


def profile_columns(
    rows: DataFrame, columns: Sequence[str], accuracy: int = 10_000
) -> DataFrame:
    """Compute one row of statistics per numeric column in one pass. Quartile relative rank error is 1 / `accuracy`."""

    def build_profile(column: str):
        quartiles = F.percentile_approx(column, [0.25, 0.5, 0.75], accuracy)
        return F.struct(
            F.lit(column).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count(column).alias("value_count"),
            F.avg(column).alias("mean"),
            F.stddev_samp(column).alias("stddev"),
            F.min(column).alias("min_value"),
            quartiles[0].alias("p25"),
            quartiles[1].alias("p50"),
            quartiles[2].alias("p75"),
            F.max(column).alias("max_value"),
        )

    return rows.agg(F.array(*map(build_profile, columns)).alias("profiles")).select(
        F.inline("profiles")
    )


def run_product_export_profile(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Export the retailer's product metrics and profile the file as downstream consumers will read it."""
    tables = open_tables(spark, location, settings)
    export = CsvExport(spark, Warehouse.of(spark, settings).folder / EXPORT_DIR)
    products = tables.current("products")
    metrics_df = product_figures(products, tables.product_sales())
    return profile_columns(
        export_per_product(metrics_df, products, export), METRIC_COLUMNS
    )
