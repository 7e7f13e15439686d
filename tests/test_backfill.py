from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.building import (
    append_to_archive,
    document_row,
    collect_rows,
    kafka_row,
    order,
    transaction_row,
    write_archive,
)
from tests.restarting import delete_last_commit
from tillhouse.plans import silver
from tillhouse.plans.backfill import SalesBackfill
from tillhouse.sources.archive import Archive


@pytest.fixture
def archive(spark, tmp_path) -> Archive:
    return Archive(spark, write_archive(tmp_path / "archive", {}))


def make_product_snapshot(snapshot_date: str, prices: dict[str, float]) -> list[tuple]:
    return [
        document_row(
            key, snapshot_date, {"product_id": key, "product_retail_price": price}
        )
        for key, price in prices.items()
    ]


def collect_revenue_by_product(fact_df) -> dict[str, float]:
    return dict(collect_rows(fact_df, "product_id", "daily_revenue"))


def test_incremental_run_prices_only_new_records(spark, tmp_path, archive):
    def run_increment(
        load_date: str, prices: dict, sold_ids: str = "", ordered_ids: str = ""
    ) -> dict:
        append_to_archive(
            archive.folder,
            "pos_transactions",
            [
                transaction_row(product=product_id, loaded=load_date)
                for product_id in sold_ids
            ],
        )
        append_to_archive(
            archive.folder,
            "order_messages",
            [
                kafka_row(0, order(product_id=product_id), read=load_date)
                for product_id in ordered_ids
            ],
        )
        append_to_archive(
            archive.folder, "product_docs", make_product_snapshot(load_date, prices)
        )
        return collect_revenue_by_product(
            SalesBackfill(spark, tmp_path).catch_up(archive)
        )

    assert run_increment("2024-03-01", {}) == {}
    assert run_increment("2024-03-02", {"1": 10}, sold_ids="12", ordered_ids="2") == {
        "1": 10,
        "2": 0,
    }
    assert run_increment("2024-03-03", {"1": 100, "2": 7}) == {"1": 10, "2": 0}
    assert SalesBackfill(spark, tmp_path).products.read().count() == 2
    assert run_increment("2024-03-04", {}, sold_ids="1", ordered_ids="2") == {
        "1": 110,
        "2": 2,
    }
    assert run_increment("2024-03-05", {}) == {"1": 110, "2": 2}


def test_late_arriving_file_is_loaded_and_priced_as_in_full_refresh(
    spark, tmp_path, archive
):
    append_to_archive(
        archive.folder,
        "product_docs",
        make_product_snapshot("2024-02-01", {"1": 1})
        + make_product_snapshot("2024-06-01", {"1": 2}),
    )
    append_to_archive(
        archive.folder,
        "pos_transactions",
        [transaction_row(loaded="2024-03-02", quantity="100")],
    )
    initial_backfill = SalesBackfill(spark, tmp_path)
    assert collect_revenue_by_product(initial_backfill.catch_up(archive)) == {"1": 200}
    delete_last_commit(initial_backfill.totals)

    late_rows = [
        transaction_row(loaded="2024-01-15"),
        transaction_row(loaded="2024-03-02", quantity="10"),
    ]
    append_to_archive(archive.folder, "pos_transactions", late_rows)
    assert collect_revenue_by_product(
        SalesBackfill(spark, tmp_path).catch_up(archive)
    ) == {"1": 221}


def test_restart_with_new_data_after_failure_between_appends_writes_no_duplicates(
    spark, tmp_path, archive, monkeypatch
):
    def failing_append(*_):
        raise OSError("made-up fault")

    append_to_archive(
        archive.folder, "product_docs", make_product_snapshot("2024-01-01", {"1": 10})
    )
    append_to_archive(
        archive.folder, "pos_transactions", [transaction_row(loaded="2024-03-02")]
    )
    append_to_archive(archive.folder, "order_messages", [kafka_row(0, order())])
    failing_backfill = SalesBackfill(spark, tmp_path)
    monkeypatch.setattr(
        failing_backfill.sales["silver_orders"], "append", failing_append
    )
    with pytest.raises(Exception, match="made-up fault"):
        failing_backfill.catch_up(archive)
    assert (
        failing_backfill.sales["silver_transactions"].read().count() == 1
        and failing_backfill.totals.read().isEmpty()
    )

    append_to_archive(
        archive.folder, "product_docs", make_product_snapshot("2024-03-05", {"1": 100})
    )
    append_to_archive(
        archive.folder, "pos_transactions", [transaction_row(loaded="2024-03-09")]
    )
    assert collect_revenue_by_product(
        SalesBackfill(spark, tmp_path).catch_up(archive)
    ) == {"1": 112}


def test_each_increment_reads_only_its_files_and_balances_partitions(
    spark, tmp_path, archive, monkeypatch
):
    original_transactions = silver.transactions
    file_counts = []
    max_partition_sizes = []

    def spy_transactions(transactions_df, catalog):
        file_counts.append(len(transactions_df.inputFiles()))
        max_partition_sizes.append(
            transactions_df.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        return original_transactions(transactions_df, catalog)

    monkeypatch.setattr(silver, "transactions", spy_transactions)
    rows_per_file = 1024 * spark.sparkContext.defaultParallelism
    append_to_archive(
        archive.folder,
        "product_docs",
        make_product_snapshot("2024-02-01", {"1": 1})
        + make_product_snapshot("2024-06-01", {"1": 2}),
    )
    for load_date in ("2024-01-15", "2024-03-02"):
        append_to_archive(
            archive.folder,
            "pos_transactions",
            [transaction_row(loaded=load_date)] * rows_per_file,
        )
    assert collect_revenue_by_product(
        SalesBackfill(spark, tmp_path).catch_up(archive)
    ) == {"1": 3 * rows_per_file}
    assert file_counts == [1, 1] and max(max_partition_sizes) <= 2048
