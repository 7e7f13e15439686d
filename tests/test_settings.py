from __future__ import annotations

from pathlib import Path

import pytest

from tillhouse.plans.model import open_tables
from tillhouse.settings import DEFAULT_RULES, Settings, load_settings

EXAMPLE_CONFIG_PATH = Path(__file__).parents[1] / "config" / "example.toml"


def test_environment_overrides_only_specified_settings():
    dev = load_settings(EXAMPLE_CONFIG_PATH)
    prod = load_settings(EXAMPLE_CONFIG_PATH, "prod")
    assert (dev.environment, dev.period, dev.broker.max_offsets_per_batch) == (
        "dev",
        "month",
        None,
    )
    assert (prod.environment, prod.period, prod.broker.max_offsets_per_batch) == (
        "prod",
        "day",
        500_000_000,
    )
    assert prod.location != dev.location and prod.broker.servers == dev.broker.servers
    assert prod.rules == DEFAULT_RULES


def test_rejects_unknown_environment():
    with pytest.raises(ValueError, match="'prd'"):
        load_settings(EXAMPLE_CONFIG_PATH, "prd")


@pytest.mark.parametrize(
    "mistake", [{"period": "week"}, {"rules": {"silver_order": {}}}]
)
def test_rejects_invalid_settings(mistake):
    with pytest.raises(ValueError):
        Settings(**mistake)


def test_settings_file_rules_are_merged_with_defaults(spark, tmp_path, awkward_archive):
    (tmp_path / "settings.toml").write_text(
        '[rules.silver_products]\nhas_cost = "product_cost IS NOT NULL"\n'
    )
    products_df = open_tables(
        spark, awkward_archive, load_settings(tmp_path / "settings.toml")
    )["silver_products"]
    assert sorted(row.doc_id for row in products_df.collect()) == ["p1", "p3b"]
