"""Maintain the SCD2 histories of customers, products and stores from snapshot exports and change records."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.history import (
    Entity,
    apply_snapshots,
    history_from_changes,
    diff_snapshots,
)
from tillhouse.operators.latest import latest_per_key
from tillhouse.plans import bronze
from tillhouse.sources import schemas
from tillhouse.sources.literal import empty_like
from tillhouse.sources.tables import LogTable, MergedTable, SnapshotTable
from tillhouse.warehouse import CLOSED, OPEN

ENTITIES = {
    "customers": Entity(
        key="customer_id",
        attributes=[name for name in schemas.CUSTOMER_FIELDS if name != "customer_id"],
        tracked=[
            "customer_city",
            "customer_state_province",
            "customer_postal_code",
            "customer_country",
            "marital_status",
            "yearly_income",
            "total_children",
            "education",
        ],
    ),
    "products": Entity(
        key="product_id",
        attributes=[name for name in schemas.PRODUCT_FIELDS if name != "product_id"],
        tracked=["product_retail_price", "product_cost", "product_brand"],
    ),
}

STORES = Entity(
    key="store_id",
    attributes=[name for name in schemas.CSV_COLUMNS["stores"] if name != "store_id"],
    tracked=["store_name", "region_id", "store_city", "store_state", "store_phone"],
)

# A store's rows with the same ingestion timestamp have no natural order. These tie-breakers keep reruns deterministic.
_STORE_TIE_BREAK = ["source_file_name", *STORES.tracked, "store_format"]


def build_history(exports: DataFrame, collection: str) -> DataFrame:
    """Build the full SCD2 history of "customers" or "products" from all exports."""
    return _merged(None, exports, bronze.list_export_times(exports), collection)


def update_history(
    exports: DataFrame, collection: str, table: MergedTable
) -> DataFrame:
    """Merge unprocessed exports into the history table and return the updated history."""
    merge_exports(
        exports,
        bronze.list_export_times(exports, besides=table.mark or []),
        collection,
        table,
    )
    return table.read()


def merge_exports(
    exports: DataFrame, export_times: Sequence[int], collection: str, table: MergedTable
) -> None:
    """Merge the exports at `export_times` into a `history_table` in one write, skipping those already processed.

    Normally only open versions are read and rewritten. A late-arriving export can split any version, so it triggers a
    full rebuild, which fails unless `exports` still contains all previously merged exports.
    """
    processed_times = table.mark or []
    new_times = sorted({*export_times} - {*processed_times})
    all_times = sorted({*export_times, *processed_times})
    if processed_times + new_times != all_times:
        _require_exports(exports, processed_times)
        table.merge(
            _merged(None, exports, all_times, collection),
            all_times,
            replacing=[OPEN, CLOSED],
        )
    elif new_times or not table.exists():
        open_versions = table.read([OPEN]) if processed_times else None
        table.merge(
            _merged(open_versions, exports, new_times, collection),
            all_times,
            replacing=[OPEN],
        )


def append_changes(
    exports: DataFrame, collection: str, table: MergedTable
) -> DataFrame:
    """Append the inserts, updates and deletes of each new export to a `change_table` and return its contents.

    A late-arriving export causes the changes of all later exports to be recomputed. Fails unless `exports` still
    contains those later exports and the one immediately before the earliest new export.
    """
    processed_times = table.mark or []
    new_times = bronze.list_export_times(exports, besides=processed_times)
    if new_times or not table.exists():
        all_times = sorted(processed_times + new_times)
        first_new_index = all_times.index(new_times[0]) if new_times else 0
        affected_times = all_times[first_new_index:]
        diff_times = all_times[max(first_new_index - 1, 0) :]
        _require_exports(exports, sorted({*diff_times} - {*new_times}))
        changes = diff_snapshots(
            _load_snapshots(exports, diff_times, collection),
            diff_times,
            ENTITIES[collection],
        )
        table.merge(
            changes.filter(bronze.is_snapshot_in(affected_times)),
            all_times,
            replacing=[str(time) for time in affected_times],
        )
    return table.read()


def deduplicate_documents(documents: DataFrame, collection: str) -> DataFrame:
    """Keep the most recently created typed document per business key and export, dropping null keys."""
    entity = ENTITIES[collection]
    keyed_documents = documents.filter(F.col(entity.key).isNotNull()).select(
        *entity.columns, "doc_id", "snapshot_at"
    )
    return latest_per_key(keyed_documents, [entity.key, "snapshot_at"], ["doc_id"])


def current_stores(store_rows: DataFrame) -> DataFrame:
    """Return the most recently ingested record for each store."""
    latest_rows = latest_per_key(
        _drop_null_store_ids(store_rows),
        [STORES.key],
        ["ingested_at", *_STORE_TIE_BREAK],
    )
    return latest_rows.select(*STORES.columns)


def store_history(store_rows: DataFrame) -> DataFrame:
    """Build the SCD2 history of stores from their rows, ordered by `ingested_at`."""
    return history_from_changes(
        _deduplicate_store_loads(store_rows), "ingested_at", STORES
    )


def stream_store_history(
    store_rows: DataFrame,
    change_log: LogTable,
    table: SnapshotTable,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that merges store rows into the history table.

    A late-arriving row can split a version, and later versions then depend on resent rows that had looked unchanged.
    `change_log` therefore retains every row. Stores in a batch are rebuilt from it, and the rest are carried over.
    """
    if not table.exists():
        table.replace(store_history(empty_like(store_rows)))

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        if table.has_reached(batch_id):
            return
        change_log.append(_deduplicate_store_loads(batch), batch_id)
        affected_keys = change_log.read(batch_id).select(STORES.key).distinct()
        rebuilt_history = store_history(
            change_log.read().join(affected_keys, STORES.key, "semi")
        )
        table.replace(
            table.read()
            .join(affected_keys, STORES.key, "anti")
            .unionByName(rebuilt_history),
            mark=batch_id,
        )

    return table.feed(store_rows, merge_batch, trigger_interval)


def _require_exports(exports: DataFrame, export_times: Sequence[int]) -> None:
    """Raise `LookupError` if a required export is missing, since every entity would appear deleted at its timestamp."""
    if export_times and (
        missing := {*export_times}
        - {
            *bronze.list_export_times(
                exports.filter(bronze.is_snapshot_in(export_times))
            )
        }
    ):
        formatted_times = ", ".join(
            f"{datetime.fromtimestamp(time / 1e6, UTC):%Y-%m-%d %H:%M:%S}"
            for time in sorted(missing)
        )
        raise LookupError(
            f"the new exports cannot be merged without those of {formatted_times}"
        )


def _merged(
    open_versions: DataFrame | None,
    exports: DataFrame,
    export_times: Sequence[int],
    collection: str,
) -> DataFrame:
    return apply_snapshots(
        open_versions,
        _load_snapshots(exports, export_times, collection),
        export_times,
        ENTITIES[collection],
    )


def _load_snapshots(
    exports: DataFrame, export_times: Sequence[int], collection: str
) -> DataFrame:
    return deduplicate_documents(
        bronze.parse_documents(
            exports.filter(bronze.is_snapshot_in(export_times)), collection
        ),
        collection,
    )


def _deduplicate_store_loads(store_rows: DataFrame) -> DataFrame:
    return latest_per_key(
        _drop_null_store_ids(store_rows), [STORES.key, "ingested_at"], _STORE_TIE_BREAK
    )


def _drop_null_store_ids(store_rows: DataFrame) -> DataFrame:
    return store_rows.filter("store_id IS NOT NULL").select(
        *STORES.columns, *schemas.INGESTION_FIELDS
    )
