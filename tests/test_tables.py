from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.building import collect_row_counts, create_df, collect_rows
from tillhouse.sources.scratch import (
    keeps_only_result,
    materialize,
    create_scratch_folder,
)
from tillhouse.sources.tables import CsvExport, LogTable, MergedTable, SnapshotTable
from tillhouse.threads import run_concurrently


def create_df_failing_in_last_task(spark):
    """Return a DataFrame whose write fails only in the last task."""
    return spark.range(0, 100, numPartitions=4).selectExpr(
        "if(id < 99, id, raise_error('made-up fault')) AS id"
    )


def add_up(rows):
    return rows.groupBy("day").agg(F.sum("n").alias("n"))


def test_table_can_be_overwritten_with_rows_read_from_itself(spark, tmp_path):
    table = SnapshotTable(spark, tmp_path / "with [brackets] and spaces")
    table.replace(spark.range(3), mark=5)
    assert collect_row_counts(
        table.replace(table.read().filter("id > 0"), mark=6)
    ) == collect_row_counts([(1,), (2,)])
    assert table.has_reached(6) and not table.has_reached(7)


def test_reading_unwritten_table_raises_file_not_found(spark, tmp_path):
    for table_cls in (SnapshotTable, LogTable):
        with pytest.raises(FileNotFoundError, match="no table has been written"):
            table_cls(spark, tmp_path).read()


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    snapshot = SnapshotTable(spark, tmp_path / "snapshot")
    log = LogTable(spark, tmp_path / "log")
    for table, write in ((snapshot, snapshot.replace), (log, log.append)):
        write(spark.range(1))
        with pytest.raises(Exception, match="made-up fault"):
            write(create_df_failing_in_last_task(spark))
        assert collect_rows(table.read()) == [(0,)]


def test_read_ignores_orphaned_staging_files(spark, tmp_path):
    log = LogTable(spark, tmp_path)
    log.append(spark.range(1))
    spark.range(50).write.parquet(str(tmp_path / "_staged-abandoned"))
    assert log.read().count() == 1


def test_expires_only_versions_from_current_run(spark, tmp_path):
    SnapshotTable(spark, tmp_path).replace(spark.range(1))
    table = SnapshotTable(spark, tmp_path)
    for size in range(2, 8):
        table.replace(spark.range(size))
    assert sorted(
        spark.read.parquet(folder).count() for folder in table.unused_folders()
    ) == [1, 4, 5, 6]
    assert table.read().count() == 7


def test_append_is_idempotent_per_label(spark, tmp_path):
    log = LogTable(spark, tmp_path)
    for label, size in ((0, 2), (0, 9), (1, 3)):
        log.append(spark.range(size), label)
    assert (log.read().count(), log.read(1).count()) == (5, 3)


def test_log_schema_evolution_allows_new_columns_but_rejects_type_changes(
    spark, tmp_path
):
    LogTable(spark, tmp_path).append(create_df(spark, "a int", [(1,)]))
    log = LogTable(spark, tmp_path)
    log.append(create_df(spark, "b string, a int", [("x", 2)]))
    assert collect_row_counts(log.read()) == collect_row_counts([(1, None), (2, "x")])
    with pytest.raises(TypeError, match="a:int"):
        log.append(create_df(spark, "a string", [("1",)]))


def test_merge_compacts_only_affected_partitions(spark, tmp_path):
    table = MergedTable(spark, tmp_path, F.col("day"), add_up)

    def merge(batch_id, *rows):
        table.merge(create_df(spark, "day int, n bigint", rows), batch_id)

    merge(0, (1, 10), (2, 20), (None, 30))
    untouched = [
        folder for folder in table.current_folders() if folder.endswith("part=1")
    ]
    for batch_id in range(1, 7):
        merge(batch_id, (2, 1), (None, 1))
    merge(7, (3, 5))
    merge(8)
    assert collect_row_counts(table.read()) == collect_row_counts(
        [(1, 10), (2, 26), (None, 36), (3, 5)]
    )
    assert collect_row_counts(table.read(["2", "none"])) == collect_row_counts(
        [(2, 26), (None, 36)]
    )
    assert (
        len(untouched) == 1
        and untouched[0] in table.current_folders()
        and len(table.current_folders()) <= 6
    )
    assert not Path(untouched[0]).with_name("part=2").exists()


def test_small_delta_is_compacted_only_when_large_partition_is_idle(spark, tmp_path):
    table = MergedTable(spark, tmp_path, F.lit("all"), add_up)
    table.QUIET_VERSIONS = 1
    folder_counts = []
    for batch_id, num_days in enumerate([5000, 1, 0, 0]):
        table.merge(
            spark.range(0, num_days, numPartitions=1).selectExpr(
                "id AS day", "1L AS n"
            ),
            batch_id,
        )
        folder_counts.append(len(table.current_folders()))
        assert collect_rows(table.read().selectExpr("count(*)", "max(n)")) == [
            (5000, 1 + (batch_id > 0))
        ]
    assert folder_counts == [1, 2, 2, 1]


def test_job_keeps_result_and_deletes_intermediate_files(spark):
    intermediate_dfs = []

    @keeps_only_result
    def run_job():
        intermediate_dfs.extend(
            run_concurrently(spark, lambda: materialize(spark.range(3)))
        )
        return materialize(intermediate_dfs[0].filter("id > 0"))

    assert run_job().count() == 2
    assert not any(
        Path(file.removeprefix("file:")).exists()
        for file in intermediate_dfs[0].inputFiles()
    )


def test_csv_export_writes_single_file_and_round_trips(spark, tmp_path):
    rows = [(' a, "b"\nc ', 0.1 + 0.2), ("back\\slash", None), ("#野", 1e-7)]
    export = CsvExport(spark, tmp_path)
    export.replace(create_df(spark, "id string, price double", [("earlier", 1.0)]))
    assert collect_row_counts(
        export.replace(create_df(spark, "id string, price double", rows).repartition(3))
    ) == collect_row_counts(rows)
    (file,) = Path(export.current_folders()[0]).glob("*.csv")
    assert file.read_text().startswith("id,price\n")


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = create_scratch_folder(spark)
    second = create_scratch_folder(spark)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert str(first) != str(second) and str(first).startswith(checkpoint_dir)
    assert all(
        checkpoint_dir.removeprefix("file:") in file
        for file in materialize(spark.range(3)).inputFiles()
    )
