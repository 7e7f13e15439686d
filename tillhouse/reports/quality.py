"""Data quality reports: rule metrics, layer reconciliation, orphan keys and duplicate customers."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numbers import percent, total
from tillhouse.functions.times import utc_month
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.groups import with_group_minimum, with_group_size
from tillhouse.operators.lookup import Lookup
from tillhouse.operators.quality import count_rule_results, passes_rules
from tillhouse.operators.stacking import union_with_label
from tillhouse.plans import direct, silver
from tillhouse.plans.model import Tables, open_tables
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.scratch import materialize


def expectation_metrics(tables: Tables) -> DataFrame:
    """Count the input rows that pass and fail each quality rule. A row may fail several rules."""
    rules_by_table = {
        name: rules for name, rules in tables.settings.rules.items() if rules
    }
    counts = union_with_label(
        "table_name",
        {
            name: count_rule_results(tables.unchecked(name), rules)
            for name, rules in rules_by_table.items()
        },
    )
    passed = F.col("passed_records")
    failed = F.col("failed_records")
    return counts.withColumn("drop_rate_pct", percent(failed, passed + failed))


def layer_reconciliation(tables: Tables) -> DataFrame:
    """Reconcile bronze and silver sales row counts per channel and ingestion month.

    A raw row is either dropped or produces one silver row, plus one per additional catalog entry for its product.
    `dropped_rows` counts rows rejected by the current rules and catalog, while `silver_rows` counts the actual table,
    so data loss or pricing against a different catalog shows up in `extra_rows`.
    """
    if tables.derives_sales_directly:
        raw_dfs = tables["bronze_transactions"], tables.for_parsing("bronze_orders")
        return direct.reconcile_sales(
            *raw_dfs, direct.price_list(tables["silver_products"])
        )
    cleanse_by_feed = {"transactions": silver.transactions, "orders": silver.orders}
    results_by_channel = {
        silver.CHANNELS[feed]: _reconcile_feed(tables, feed, cleanse)
        for feed, cleanse in cleanse_by_feed.items()
    }
    return union_with_label("order_channel", results_by_channel)


def _reconcile_feed(
    tables: Tables, feed: str, cleanse: Callable[[DataFrame, Lookup], DataFrame]
) -> DataFrame:
    raw_df = tables[f"bronze_{feed}"]
    silver_table = f"silver_{feed}"
    cleansed_df = cleanse(tables.for_parsing(f"bronze_{feed}"), tables.unique_catalog)
    valid_df = cleansed_df.filter(passes_rules(tables.settings.rules[silver_table]))
    stages = (
        tables[silver_table]
        .selectExpr("ingested_at", "'silver' AS stage", "quantity", "total_amount")
        .unionByName(
            raw_df.selectExpr("ingested_at", "'raw' AS stage"), allowMissingColumns=True
        )
        .unionByName(
            valid_df.selectExpr("ingested_at", "'kept' AS stage"),
            allowMissingColumns=True,
        )
    )
    raw_count, valid_count, silver_count = (
        F.count_if(F.col("stage") == stage) for stage in ("raw", "kept", "silver")
    )
    return stages.groupBy(utc_month("ingested_at").alias("ingest_month")).agg(
        raw_count.alias("raw_rows"),
        (raw_count - valid_count).alias("dropped_rows"),
        (silver_count - valid_count).alias("extra_rows"),
        silver_count.alias("silver_rows"),
        total("quantity").alias("units"),
        total("total_amount").alias("revenue"),
    )


def orphan_fact_keys(
    fact_sales: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Find sales fact foreign keys with no matching dimension row, including nulls, with their row count and revenue.

    Join keys follow the dimension name, e.g. `store_id` for "store". The fact table is scanned once for all dimensions.
    """
    fact_keys = fact_sales.select(
        "daily_revenue", *(F.col(f"{name}_id").alias(name) for name in dimensions)
    )
    key_totals = (
        fact_keys.unpivot("daily_revenue", list(dimensions), "dimension", "missing_key")
        .groupBy("dimension", "missing_key")
        .agg(F.count("*").alias("fact_rows"), total("daily_revenue").alias("revenue"))
    )
    dimension_keys = {
        name: df.select(F.col(f"{name}_id").alias("missing_key"))
        for name, df in dimensions.items()
    }
    return key_totals.join(
        union_with_label("dimension", dimension_keys),
        ["dimension", "missing_key"],
        "anti",
    )


def duplicate_customer_groups(customers: DataFrame) -> DataFrame:
    """Group accounts that are transitively linked by a shared email address or phone number.

    Matching ignores surrounding spaces and email case. Each group is identified by its smallest `customer_id`.
    """
    accounts = materialize(
        customers.selectExpr(
            "customer_id",
            "lower(trim(customer_email)) AS email",
            "trim(customer_phone) AS phone",
        )
    )
    contacts = accounts.unpivot(
        "customer_id", ["email", "phone"], "kind", "value"
    ).filter("value <> ''")
    # Linking each account to the smallest ID with the same contact yields the same components as linking all pairs.
    edges = with_group_minimum(
        contacts, ["kind", "value"], "customer_id", "first_holder"
    )
    components = connected_components(edges.select("customer_id", "first_holder")).toDF(
        "customer_id", "root"
    )
    account_groups = accounts.join(components, "customer_id", "left").select(
        "customer_id", F.coalesce("root", "customer_id").alias("group_id")
    )
    return with_group_size(account_groups, ["group_id"], "customer_id", "group_size")


def run_expectation_metrics(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report how many rows pass and fail each quality rule."""
    return expectation_metrics(open_tables(spark, location, settings))


def run_layer_reconciliation(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the bronze-to-silver reconciliation of sales rows, per channel and month."""
    return layer_reconciliation(open_tables(spark, location, settings))


def run_orphan_fact_keys(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report sales fact foreign keys that match no current dimension row, with their revenue."""
    tables = open_tables(spark, location, settings)
    dimensions = {
        name: tables.current(f"{name}s") for name in ("store", "product", "customer")
    }
    return orphan_fact_keys(tables["fact_sales"], dimensions)


def run_duplicate_customer_groups(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report groups of accounts that share an email address or phone number."""
    return duplicate_customer_groups(
        open_tables(spark, location, settings).current("customers")
    )
