"""Column masking based on data classification rather than per-table rules."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.stacking import union_with_label
from tillhouse.plans.model import open_tables
from tillhouse.settings import DEFAULT_SETTINGS, Settings

PII_TAG = "PII"

# Fixed replacement for PII values, regardless of their length.
MASK = "***MASKED_PII***"


def is_privileged(
    groups: Collection[str], settings: Settings = DEFAULT_SETTINGS
) -> bool:
    """Return whether any of the groups has access to all rows and columns."""
    return not set(groups).isdisjoint(settings.privileged_groups)


def mask_personal_data(
    rows: DataFrame, groups: Collection[str], settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Mask PII columns unless one of `groups` is privileged. Nulls are preserved and the stored table is unchanged."""
    if is_privileged(groups, settings):
        return rows
    pii_columns = [
        name for name in rows.columns if settings.classifications.get(name) == PII_TAG
    ]
    return rows.withColumns(
        {name: F.when(F.col(name).isNotNull(), MASK) for name in pii_columns}
    )


def run_masked_customers(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Union the compliance and regional manager views of the customer history to verify the masking policy."""
    history = open_tables(spark, location, settings)["scd2_customers"]
    groups = "data_compliance", "regional_manager"
    return union_with_label(
        "viewer_group",
        {group: mask_personal_data(history, [group], settings) for group in groups},
    )
