from __future__ import annotations

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.building import utc_datetime, create_df, collect_rows
from tillhouse.functions import sketches
from tillhouse.functions.json_text import to_json_object, with_default_field
from tillhouse.functions.numbers import rounded, whole_number
from tillhouse.functions.times import (
    cell_instant,
    iso_instant,
    till_instant,
    utc_date,
    utc_minute,
)


def apply_to_values(spark, column_func, values, sql_type="string") -> dict:
    df = create_df(spark, f"value {sql_type}", [(value,) for value in values])
    return dict(collect_rows(df.select("value", column_func("value"))))


def test_integer_parsing_accepts_only_sign_and_digits_within_int_range(spark):
    expected = {"7": 7, " -7 ": -7, "+007": 7, "-2147483648": -(2**31)}
    expected |= dict.fromkeys(
        ["2147483648", "2.0", "1e3", "1,000", "- 7", "7\n", "٧", "", None]
    )
    assert apply_to_values(spark, whole_number, expected) == expected


def test_csv_timestamps_require_valid_date_with_optional_time(spark):
    expected = {
        " 2024-02-29 ": utc_datetime("2024-02-29"),
        "2024-03-10 02:30:00": utc_datetime("2024-03-10 02:30"),
    }
    expected |= dict.fromkeys(
        [
            "2023-02-29",
            "2024",
            "2024-3-1",
            "10:15:00",
            "2024-03-01T10:00:00",
            "today",
            None,
        ]
    )
    assert apply_to_values(spark, cell_instant, expected) == expected


def test_iso_timestamps_default_to_utc_without_offset(spark):
    expected = {
        "2024-07-05T11:34:33Z": utc_datetime("2024-07-05 11:34:33"),
        "2024-07-05T11:34:33.25": utc_datetime("2024-07-05 11:34:33.25"),
        "2024-07-05T17:04:33+05:30": utc_datetime("2024-07-05 11:34:33"),
        "2024-07-05": utc_datetime("2024-07-05"),
    }
    expected |= dict.fromkeys(
        ["just now", "now", "1720179273", "2024-07-05T25:00:00Z", None]
    )
    assert apply_to_values(spark, iso_instant, expected) == expected


def test_pos_timestamps_accept_month_first_format(spark):
    expected = {
        "7/5/2024T11:34:33Z": utc_datetime("2024-07-05 11:34:33"),
        "12/31/2024T23:00:00-09:00": utc_datetime("2025-01-01 08:00"),
        "2024-07-05 11:34:33": utc_datetime("2024-07-05 11:34:33"),
    }
    expected |= dict.fromkeys(
        ["7/5/2024", "13/5/2024T11:34:33Z", "2/30/2024T11:34:33Z", "pending"]
    )
    assert apply_to_values(spark, till_instant, expected) == expected


def test_timestamps_are_floored_to_utc_day_and_minute(spark):
    timestamps = [
        utc_datetime("2024-03-01 00:00:00"),
        utc_datetime("1969-12-31 23:59:59.999999"),
    ]
    assert list(apply_to_values(spark, utc_date, timestamps, "timestamp").values()) == [
        date(2024, 3, 1),
        date(1969, 12, 31),
    ]
    assert list(
        apply_to_values(spark, utc_minute, timestamps, "timestamp").values()
    ) == [timestamps[0], utc_datetime("1969-12-31 23:59")]


def test_rounds_half_away_from_zero_despite_floating_point_error(spark):
    expected = {
        1.005: 1.01,
        -1.005: -1.01,
        1.0049999999999997: 1.01,
        1.00499: 1.0,
        None: None,
    }
    assert apply_to_values(spark, rounded, expected, "double") == expected


def test_with_default_field_adds_field_only_if_missing_and_sorts_keys(spark):
    expected = {
        '{"z": 1, "a": {"y": [true], "b": null}}': '{"a":{"b":null,"y":[true]},"user":"system","z":1}',
        '{"user": null}': '{"user":null}',
        '{"User": "x"}': '{"User":"x","user":"system"}',
    }
    expected |= dict.fromkeys(
        ["{}", "[1]", "null", "user=x", '{"user": "x"} y', None], '{"user":"system"}'
    )
    assert (
        apply_to_values(
            spark, lambda column: with_default_field(column, "user", "system"), expected
        )
        == expected
    )


def test_to_json_object_preserves_nulls_and_microseconds(spark):
    df = create_df(
        spark,
        "time timestamp, note string",
        [(utc_datetime("2024-03-01 10:00:00.000001"), None)],
    )
    parsed_json = json.loads(df.select(to_json_object("time", "note")).first()[0])
    assert parsed_json == {"time": "2024-03-01T10:00:00.000001Z", "note": None}


def test_distinct_sketch_counts_empty_strings_and_ignores_nulls(spark):
    df = create_df(
        spark,
        "shop int, id string",
        [(1, ""), (1, "a"), (1, "a"), (1, None), (2, None)],
    )
    assert dict(
        collect_rows(
            df.groupBy("shop").agg(
                sketches.estimate_distinct_count(sketches.distinct_sketch("id"))
            )
        )
    ) == {1: 2, 2: 0}


def test_distinct_estimate_is_independent_of_duplicates_and_partitioning(spark):
    def estimate_cardinality(df, num_buckets):
        sketches_df = df.groupBy(F.col("id") % num_buckets).agg(
            sketches.distinct_sketch("id").alias("sketch")
        )
        return sketches_df.agg(
            sketches.estimate_distinct_count(sketches.merge_sketches("sketch"))
        ).first()[0]

    ids_df = spark.range(200_000)
    assert (
        estimate_cardinality(ids_df, 1)
        == estimate_cardinality(ids_df.union(ids_df).repartition(5), 7)
        == pytest.approx(200_000, rel=0.03)
    )
