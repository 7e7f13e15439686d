from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.building import (
    utc_datetime,
    collect_row_counts,
    append_to_archive,
    document_row,
    create_df,
    store_row,
)
from tests.comparing import assert_matches_sql
from tests.restarting import delete_last_commit
from tillhouse.crosscheck import load_query
from tillhouse.plans import bronze, history
from tillhouse.sources.archive import Archive
from tillhouse.sources.tables import LogTable
from tillhouse.streaming.running import await_queries
from tillhouse.warehouse import Warehouse, change_table, history_table


def january_timestamp(day: int):
    return utc_datetime(f"2024-01-{day:02}")


def create_product_snapshots(spark, *states):
    """Create consecutive daily snapshots of one product. Each state is (name, price), or None if the product is absent."""
    documents = [
        (
            document_row(
                "a",
                f"2024-01-{day:02}",
                {
                    "product_id": 1,
                    "product_name": state[0],
                    "product_retail_price": state[1],
                },
            )
            if state
            else document_row("unreadable", f"2024-01-{day:02}", "{")
        )
        for day, state in enumerate(states, 1)
    ]
    return create_df(spark, "product_docs", documents)


def filter_by_days(snapshots_df, days: str):
    return snapshots_df.filter(
        F.col("snapshot_at").isin([january_timestamp(int(day)) for day in days])
    )


def test_new_version_starts_on_tracked_change_or_reinsert(spark):
    snapshots_df = create_product_snapshots(
        spark, ("Tea", 3), (None, 3.0), ("Tea", 4), None, ("Tea", 4), ("Tea", None)
    )
    history_df = history.build_history(snapshots_df, "products")
    assert collect_row_counts(
        history_df, "product_name", "product_retail_price", "start_at", "end_at"
    ) == collect_row_counts(
        [
            (None, 3.0, january_timestamp(1), january_timestamp(3)),
            ("Tea", 4.0, january_timestamp(3), january_timestamp(4)),
            ("Tea", 4.0, january_timestamp(5), january_timestamp(6)),
            ("Tea", None, january_timestamp(6), None),
        ]
    )


@pytest.mark.parametrize("runs", ["12345", "1 123 123 1234 12345", "1245 12345"])
def test_change_feed_includes_untracked_columns_regardless_of_snapshot_arrival(
    spark, tmp_path, runs
):
    snapshots_df = create_product_snapshots(
        spark, ("Tea", 3), ("Tea", 3.0), (None, 4), None, ("Tea", 4)
    )
    for days in runs.split():
        history.append_changes(
            filter_by_days(snapshots_df, days),
            "products",
            change_table(spark, tmp_path),
        )
    assert collect_row_counts(
        change_table(spark, tmp_path).read().drop("product_id")
    ) == collect_row_counts(
        [
            (january_timestamp(1), "insert", ""),
            (january_timestamp(3), "update", "product_name,product_retail_price"),
            (january_timestamp(4), "delete", ""),
            (january_timestamp(5), "insert", ""),
        ]
    )


@pytest.mark.parametrize("collection", ["customers", "products"])
def test_incremental_snapshot_merges_produce_full_history(
    spark, tmp_path, awkward_archive, collection
):
    snapshots_df = Archive(spark, awkward_archive).exports(collection)
    for snapshot_micros in bronze.list_export_times(snapshots_df):
        batch_df = snapshots_df.filter(F.unix_micros("snapshot_at") == snapshot_micros)
        history.update_history(batch_df, collection, history_table(spark, tmp_path))

    table = history_table(spark, tmp_path)
    folders_before = table.current_folders()
    rerun_df = history.update_history(snapshots_df, collection, table)
    assert table.current_folders() == folders_before
    assert_matches_sql(rerun_df, awkward_archive, load_query(f"scd2_{collection}"))


def test_late_snapshot_is_ingested_and_splits_existing_version(spark, tmp_path):
    snapshots_df = create_product_snapshots(spark, ("Tea", 3), ("Tea", 4), ("Tea", 3))
    bronze_table = LogTable(spark, tmp_path / "raw")
    for days in ("13", "12"):
        bronze.ingest_exports(filter_by_days(snapshots_df, days), bronze_table)
        history_df = history.update_history(
            bronze_table.read(), "products", history_table(spark, tmp_path / "history")
        )
    assert bronze_table.read().count() == 3
    assert collect_row_counts(
        history_df, "product_retail_price", "end_at"
    ) == collect_row_counts(
        [(3, january_timestamp(2)), (4, january_timestamp(3)), (3, None)]
    )


def test_closed_versions_are_not_rewritten_and_late_snapshot_requires_replay(
    spark, tmp_path
):
    snapshots_df = create_product_snapshots(
        spark, ("Tea", 1), ("Tea", 3), ("Tea", 4), ("Chai", 4)
    )
    table = history_table(spark, tmp_path)
    files_before = set(
        history.update_history(
            filter_by_days(snapshots_df, "23"), "products", table
        ).inputFiles()
    )
    files_after = set(
        history.update_history(
            filter_by_days(snapshots_df, "4"), "products", table
        ).inputFiles()
    )
    assert collect_row_counts(
        spark.read.parquet(*files_before & files_after),
        "product_retail_price",
        "end_at",
    ) == collect_row_counts([(3, january_timestamp(3))])
    with pytest.raises(
        LookupError, match="without those of 2024-01-02 00:00:00, 2024-01-03"
    ):
        history.update_history(filter_by_days(snapshots_df, "14"), "products", table)
    assert set(table.read().inputFiles()) == files_after


def run_store_scd2(spark, archive_dir, rows):
    append_to_archive(archive_dir, "pos_stores", rows)
    warehouse = Warehouse(spark, archive_dir / "lake")
    stream_df = Archive(spark, archive_dir).stream("stores")
    await_queries(
        history.stream_store_history(
            stream_df, warehouse["store_changes"], warehouse["scd2_stores"]
        )
    )
    return warehouse["scd2_stores"]


def test_late_store_row_splits_version_and_promotes_resent_row_to_new_version(
    spark, tmp_path
):
    table = run_store_scd2(
        spark,
        tmp_path,
        [store_row("s", "2024-01-01"), store_row("s", "2024-01-05", kind="depot")],
    )
    assert collect_row_counts(
        table.read(), "store_format", "start_at", "end_at"
    ) == collect_row_counts([("depot", january_timestamp(1), None)])

    table = run_store_scd2(
        spark, tmp_path, [store_row("s", "2024-01-03", city="Birch")]
    )
    assert collect_row_counts(
        table.read(), "store_city", "store_format", "start_at", "end_at"
    ) == collect_row_counts(
        [
            ("Ash", "corner", january_timestamp(1), january_timestamp(3)),
            ("Birch", "corner", january_timestamp(3), january_timestamp(5)),
            ("Ash", "depot", january_timestamp(5), None),
        ]
    )


def test_store_history_does_not_depend_on_arrival_order_or_replays(spark, tmp_path):
    rng = random.Random(3)

    def make_random_store_row():
        store_id = rng.choice(["a", "b", "c", "d", None])
        load_date = f"2024-01-{rng.randint(1, 12):02}"
        return store_row(
            store_id,
            load_date,
            phone=rng.choice(["1", "1", None]),
            kind=rng.choice(["x", "y", None]),
        )

    for batch_size in (25, 2, 25):
        delete_last_commit(
            run_store_scd2(
                spark, tmp_path, [make_random_store_row() for _ in range(batch_size)]
            )
        )
    assert_matches_sql(
        run_store_scd2(spark, tmp_path, []).read(), tmp_path, load_query("scd2_stores")
    )
