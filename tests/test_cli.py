"""Tests for CLI commands that do not require a warehouse built by the daily job."""

from __future__ import annotations

import pytest

from tests import awkward
from tests.building import collect_row_counts, append_to_archive, write_archive
from tests.comparing import assert_matches_sql
from tillhouse import cli
from tillhouse.crosscheck import load_query
from tillhouse.sources.tables import LogTable
from tillhouse.warehouse import Warehouse


def command(spark, *args: object) -> None:
    cli.main(list(map(str, args)), spark)


def test_list_shows_every_job_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[1] for line in lines] == [*cli.REPORTS, *cli.BUILDS]
    assert all(line.endswith(".") for line in lines)


def test_daily_job_requires_location(capsys):
    with pytest.raises(SystemExit):
        cli.main(["daily", "--archive", "anywhere"])
    assert "give --location" in capsys.readouterr().err


def test_invalid_location_error_includes_path(spark, tmp_path):
    with pytest.raises(SystemExit, match="no warehouse or archive at .*lkae"):
        command(spark, "--location", tmp_path / "lkae", "report", "top_stores")


def test_report_runs_directly_on_archive(spark, tmp_path, awkward_archive):
    command(
        spark,
        "report",
        "top_stores",
        "--archive",
        awkward_archive,
        "--output",
        tmp_path / "out",
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")),
        awkward_archive,
        load_query("top_stores"),
    )


def test_report_on_archive_applies_configured_quality_rules(
    spark, tmp_path, awkward_archive
):
    (tmp_path / "settings.toml").write_text(
        "[rules.silver_inventory]\nhas_store = 'store_id IS NOT NULL'\n"
    )
    report_args = "report", "latest_readings", "--archive", awkward_archive, "--output"
    command(spark, *report_args, tmp_path / "default")
    command(
        spark,
        "--settings",
        tmp_path / "settings.toml",
        *report_args,
        tmp_path / "strict",
    )
    store_ids = {
        name: set(
            collect_row_counts(spark.read.parquet(str(tmp_path / name)), "store_id")
        )
        for name in ("default", "strict")
    }
    assert store_ids == {"default": {("s1",), (None,)}, "strict": {("s1",)}}


@pytest.mark.parametrize("name", ["silver_inventory", "fact_inventory"])
def test_rerunning_build_loads_new_records_without_duplicates(spark, tmp_path, name):
    archive = write_archive(tmp_path / "archive", {})
    messages = awkward.TABLE_ROWS["inventory_messages"]
    for batch in (messages[:5], messages[5:]):
        append_to_archive(archive, "inventory_messages", batch)
        command(spark, "--location", tmp_path, "build", name, "--archive", archive)
        assert_matches_sql(
            Warehouse(spark, tmp_path / "builds").read(name), archive, load_query(name)
        )


def test_loads_feed_without_declared_schema(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "suppliers.csv").write_text("id,name\n7,Ash\n")
    command(spark, "--location", tmp_path, "load", "suppliers", tmp_path / "in")
    assert collect_row_counts(
        LogTable(spark, tmp_path / "feeds" / "suppliers").read(), "id", "name"
    ) == collect_row_counts([("7", "Ash")])
