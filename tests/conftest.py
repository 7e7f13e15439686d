from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import TABLE_ROWS
from tests.building import write_archive
from tillhouse.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a non-UTC SparkSession to catch jobs that depend on the session time zone."""
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def _get_sample_archive_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_archive() -> str:
    return _get_sample_archive_path("sf0.001")


@pytest.fixture(scope="session")
def medium_archive() -> str:
    return _get_sample_archive_path("sf0.01")


@pytest.fixture(scope="session")
def large_archive() -> str:
    return _get_sample_archive_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_archive(tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("awkward"), TABLE_ROWS)


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def configure(spark):
    """Override Spark configuration for one test and restore it on teardown."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_tasks(configure) -> None:
    """Disable AQE partition coalescing so small test datasets still run across multiple tasks."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
