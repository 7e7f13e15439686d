"""Route each message of the order stream to either the silver table or the quarantine table, never both."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from tillhouse.operators.lookup import Lookup, sampled
from tillhouse.operators.payloads import READABLE_COLUMN
from tillhouse.operators.quality import (
    failed_rules,
    passes_rules,
    rule_results,
    rule_metrics,
)
from tillhouse.plans.silver import CATALOG_COLUMNS, ORDER_COLUMNS, parse_order_lines
from tillhouse.settings import Rules
from tillhouse.sources.literal import empty_like
from tillhouse.sources.tables import BATCH_COLUMN, LogTable
from tillhouse.streaming.running import await_queries
from tillhouse.telemetry.events import FlowMetrics
from tillhouse.warehouse import Warehouse

_MESSAGE_COLUMNS = ("msg_partition", "msg_offset", "msg_value", "ingested_at")
_QUARANTINE_COLUMNS = (
    "msg_partition",
    "msg_offset",
    "order_id",
    "reasons",
    "msg_value",
)


def split_orders(
    messages: DataFrame,
    cleansed_products: DataFrame,
    rules: Rules,
    warehouse: Warehouse,
) -> tuple[FlowMetrics, FlowMetrics]:
    """Write all available messages to `silver_orders` or `order_quarantine` and return metrics for both tables.

    Quarantined messages keep their raw payload and all rejection reasons.

    Each batch is parsed and validated once, then staged in a single write partitioned by `is_rejected`. The partitions
    are then moved into the target tables. If a run stops after staging, the retry only completes the move, even if the
    catalog has since changed.
    """
    orders_table = warehouse["silver_orders"]
    quarantine_table = warehouse["order_quarantine"]
    catalog = _build_catalog_lookup(cleansed_products)
    metrics = Counter()
    staging_table = LogTable(
        orders_table.spark,
        orders_table.folder / "_verdicts",
        partition_by=["is_rejected"],
    )

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        if not staging_table.holds(batch_id):
            rule_observation = Observation()
            write_observation = Observation()
            validated = _validate_messages(batch, catalog, rules).observe(
                rule_observation, *rule_metrics(rules, among="entry IS NOT NULL")
            )
            count_exprs = F.expr("count_if(NOT is_rejected) AS _accepted"), F.expr(
                "count_if(is_rejected) AS _rejected"
            )
            staging_table.append(
                _select_rows_to_store(validated, rules).observe(
                    write_observation, *count_exprs
                ),
                batch_id,
            )
            metrics.update(rule_observation.get | write_observation.get)
        batch_path = staging_table.folder / f"{BATCH_COLUMN}={batch_id}"
        orders_table.adopt(batch_path / "is_rejected=false", batch_id)
        quarantine_table.adopt(batch_path / "is_rejected=true", batch_id)

    if not (orders_table.exists() and quarantine_table.exists()):
        empty_df = _validate_messages(empty_like(messages), catalog, rules)
        orders_table.declare(empty_df.select(*ORDER_COLUMNS).schema)
        quarantine_table.declare(empty_df.select(*_QUARANTINE_COLUMNS).schema)
    await_queries(orders_table.feed(messages.select(*_MESSAGE_COLUMNS), append_batch))
    return FlowMetrics(metrics["_accepted"], rule_results(metrics, rules)), FlowMetrics(
        metrics["_rejected"]
    )


def _build_catalog_lookup(cleansed_products: DataFrame) -> Lookup:
    """Build a lookup that pairs each catalog `entry` struct with the columns of its product's latest entry."""
    entries = cleansed_products.select(
        "product_id", F.struct("doc_id", *CATALOG_COLUMNS).alias("entry")
    )
    latest_entry = F.max("entry").over(Window.partitionBy("product_id"))
    return Lookup(
        entries.withColumn("last", latest_entry).select(
            "product_id", "entry", "last.*"
        ),
        "product_id",
    )


def _validate_messages(messages: DataFrame, catalog: Lookup, rules: Rules) -> DataFrame:
    """Return one row per message and catalog entry, with `is_rejected` and `reasons` columns.

    All rows of a message share the result of validating it against its product's latest entry.
    """
    lines = catalog.join(
        parse_order_lines(messages),
        "left",
        sample=lambda: parse_order_lines(sampled(messages)),
    )
    rejection_reasons = F.concat_ws(
        ",", F.when(F.isnull("entry"), "unknown_product"), *failed_rules(rules)
    )
    validation_columns = {
        "is_rejected": F.isnull("entry") | ~passes_rules(rules).eqNullSafe(True),
        "reasons": F.when(F.col(READABLE_COLUMN), rejection_reasons).otherwise(
            "corrupt_payload"
        ),
    }
    return lines.withColumns(validation_columns).withColumns(
        {name: F.col("entry")[name] for name in CATALOG_COLUMNS}
    )


def _select_rows_to_store(validated: DataFrame, rules: Rules) -> DataFrame:
    """Keep one row per rejected message, plus the valid rows of accepted messages without their raw payload."""
    is_rejected = F.col("is_rejected")
    output_rows = validated.filter(
        F.when(is_rejected, F.expr("entry.doc_id <=> doc_id")).otherwise(
            passes_rules(rules)
        )
    )
    quarantine_columns = (
        F.when(is_rejected, F.col(name)).alias(name)
        for name in _QUARANTINE_COLUMNS
        if name != "order_id"
    )
    return output_rows.select(is_rejected, *ORDER_COLUMNS, *quarantine_columns)
