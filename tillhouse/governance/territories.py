"""Row-level security. Users see only their mapped territories; users with no mapping see all rows."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.governance.masking import is_privileged
from tillhouse.operators.lookup import Lookup
from tillhouse.operators.payloads import with_json_fields
from tillhouse.plans.model import Tables, open_tables
from tillhouse.reports.stores import regional_report, store_territories
from tillhouse.settings import DEFAULT_SETTINGS, Settings

# Scope label for users with no territory.
UNRESTRICTED = "ALL_REGIONS (ADMIN)"


def get_user_territories(mapping: DataFrame, audit_logs: DataFrame) -> DataFrame:
    """Return a row per user and `territory` for users in the mapping or audit log. Unmapped users get one null."""
    mapped = mapping.selectExpr(
        "user_email AS logged_in_user", "mapped_region AS territory"
    )
    active = with_json_fields(audit_logs, "metadata", {"user": "string"}).select(
        F.col("user").alias("logged_in_user")
    )
    users = mapped.select("logged_in_user").unionByName(active).dropna().distinct()
    return users.join(mapped.dropna().distinct(), "logged_in_user", "left")


def governance_scope(territories: DataFrame) -> DataFrame:
    """Format the output of `get_user_territories` for display, labelling null territories as unrestricted."""
    scope = F.coalesce("territory", F.lit(UNRESTRICTED))
    return territories.select("logged_in_user", scope.alias("active_governance_scope"))


def expand_rows_per_user(
    rows: DataFrame, region_column: str, territories: DataFrame
) -> DataFrame:
    """Replicate each report row for every authorized user, so the report can be sent to all users at once.

    Each row gets two join keys: one for its territory and one for unrestricted users. A flag distinguishes them
    instead of a sentinel value, so no territory name can grant access to all rows.
    """
    user_keys = territories.selectExpr(
        "logged_in_user", "territory IS NULL AS _to_all", "nvl(territory, '') AS _to"
    )
    keyed_rows = rows.selectExpr(
        "*", f"stack(2, false, {region_column}, true, '') AS (_to_all, _to)"
    )
    return (
        Lookup(user_keys, "_to_all", "_to")
        .join(keyed_rows)
        .select("logged_in_user", *rows.columns)
    )


def filter_by_user_territory(
    rows: DataFrame, tables: Tables, user: str, groups: Collection[str] = ()
) -> DataFrame:
    """Filter any table with a `store_id`, such as the sales fact, to the stores in the user's territories."""
    if is_privileged(groups, tables.settings):
        return rows
    mapped = tables["user_region_mapping"].filter(F.col("user_email") == user)
    allowed = mapped.selectExpr("mapped_region AS store_region").dropna()
    if allowed.isEmpty():
        return rows
    stores = store_territories(tables.current("stores"), tables["bronze_regions"]).join(
        allowed, "store_region", "semi"
    )
    return (
        Lookup(stores.select("store_id"), "store_id")
        .join(rows, "semi")
        .select(*rows.columns)
    )


def _load_user_territories(tables: Tables) -> DataFrame:
    return get_user_territories(
        tables["user_region_mapping"], tables.for_parsing("audit_logs")
    )


def run_governance_scope(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the territories that each known user can access."""
    return governance_scope(
        _load_user_territories(open_tables(spark, location, settings))
    )


def run_regional_sales_for_user(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the regional sales report rows visible to each known user."""
    tables = open_tables(spark, location, settings)
    return expand_rows_per_user(
        regional_report(tables), "store_region", _load_user_territories(tables)
    )
