"""Tests for PII masking and row-level security. All email addresses and phone numbers are synthetic."""

from __future__ import annotations

from dataclasses import replace

import pytest

from tests.building import collect_row_counts, create_df, collect_rows
from tillhouse.governance.masking import MASK, mask_personal_data
from tillhouse.governance.territories import filter_by_user_territory
from tillhouse.plans.model import open_tables
from tillhouse.settings import DEFAULT_SETTINGS

PEOPLE = [("Ann", "ann@mail.example", None), ("Bob", "", "+999 1")]


@pytest.fixture
def people(spark):
    return create_df(
        spark,
        "customer_name string, customer_email string, customer_phone string",
        PEOPLE,
    )


def test_pii_columns_are_masked_unless_any_group_is_privileged(people):
    assert collect_rows(mask_personal_data(people, [])) == [
        ("Ann", MASK, None),
        ("Bob", MASK, MASK),
    ]
    assert (
        collect_rows(mask_personal_data(people, ["regional_manager", "admins"]))
        == PEOPLE
    )


def test_masking_follows_column_classification(people):
    settings = replace(
        DEFAULT_SETTINGS,
        classifications={"customer_name": "PII", "customer_email": "Public"},
    )
    assert collect_rows(mask_personal_data(people, [], settings))[0] == (
        MASK,
        "ann@mail.example",
        None,
    )


@pytest.mark.parametrize(
    ("user", "groups", "stores"),
    [
        ("ann@staff.example", [], {"s1", "s3", ""}),
        ("bob@staff.example", [], {"s2", "s5"}),
        ("BOB@staff.example", [], set()),
        ("dan@staff.example", [], set()),
        ("dan@staff.example", ["data_compliance"], None),
        ("cat@staff.example", [], None),
        ("x' OR '1' = '1", [], None),
    ],
)
def test_territory_filter_returns_authorized_rows_without_duplicates(
    spark, awkward_archive, user, groups, stores
):
    fact_rows = [
        (1, store_id)
        for store_id in ("s1", "s2", "s3", "s4", "s5", "", "unknown", None)
    ]
    fact_df = create_df(spark, "units int, store_id string", fact_rows)
    filtered_df = filter_by_user_territory(
        fact_df, open_tables(spark, awkward_archive), user, groups
    )
    assert collect_row_counts(filtered_df) == collect_row_counts(
        [row for row in fact_rows if stores is None or row[1] in stores]
    )
