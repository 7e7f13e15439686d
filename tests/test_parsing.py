"""Fuzz the parsers against Python's standard library with thousands of synthetic inputs, many of them malformed."""

from __future__ import annotations

import json
import random
import re
from datetime import datetime

from tests.building import (
    utc_datetime,
    flow_event,
    create_df,
    collect_rows,
    flow_progress_details,
)
from tillhouse.functions.numbers import whole_number
from tillhouse.functions.times import cell_instant
from tillhouse.operators.payloads import READABLE_COLUMN, with_json_fields
from tillhouse.telemetry.flows import flow_summary

FIELDS = {"id": "string", "units": "int", "price": "double", "flag": "boolean"}
STRING_FIELD_VALUES = [
    "",
    " ",
    "7",
    "true",
    "NaN",
    'a "b" \\ }',
    "é野😀",
    "\x00\n",
    17,
    -5,
    10**25,
    None,
]
JSON_VALUES = [
    *STRING_FIELD_VALUES,
    0,
    2**31 - 1,
    2**31,
    2.5,
    1e-7,
    True,
    False,
    [],
    [1, {"units": 9}],
    {},
    {"id": "in", "price": [1]},
]


def coerce_to_sql_type(value: object, sql_type: str) -> object:
    value_type = type(value)
    if sql_type == "string":
        return None if value is None else str(value)
    if sql_type == "double":
        return float(value) if value_type in (int, float) else None
    if sql_type == "boolean":
        return value if value_type is bool else None
    limit = 2**31 if sql_type == "int" else 2**63
    return value if value_type is int and -limit <= value < limit else None


def mutate_text(rng: random.Random, text: str, alphabet: str) -> str:
    """Return the text with up to two random character substitutions, insertions or deletions."""
    for _ in range(rng.randrange(3)):
        index = rng.randrange(len(text) + 1)
        text = (
            text[:index]
            + rng.choice(["", *alphabet])
            + text[index + rng.randrange(2) :]
        )
    return text


def test_json_parsing_matches_python(spark):
    rng = random.Random(6)

    def generate_payload() -> str:
        names = rng.sample([*FIELDS, "extra", "ID"], rng.randint(0, 6))
        body = {
            name: rng.choice(STRING_FIELD_VALUES if name == "id" else JSON_VALUES)
            for name in names
        }
        text = json.dumps(body, ensure_ascii=False, indent=rng.choice([None, 1]))
        return mutate_text(rng, text, '{}[]",: x') if rng.random() < 0.5 else text

    def build_expected_row(text: str) -> tuple:
        try:
            body = json.loads(text)
        except ValueError:
            body = None
        fields = body if isinstance(body, dict) else {}
        return (
            text,
            *(
                coerce_to_sql_type(fields.get(name), sql_type)
                for name, sql_type in FIELDS.items()
            ),
            isinstance(body, dict),
        )

    texts = [generate_payload() for _ in range(5000)]
    parsed_df = with_json_fields(
        create_df(spark, "text string", [(text,) for text in texts]), "text", FIELDS
    )
    assert [
        row
        for row in collect_rows(parsed_df, "text", *FIELDS, READABLE_COLUMN)
        if row != build_expected_row(row[0])
    ] == []


def test_count_type_mismatch_preserves_rest_of_quality_report(spark):
    rng = random.Random(7)

    def generate_entry() -> dict:
        return {
            "name": rng.choice(STRING_FIELD_VALUES),
            "passed_records": rng.choice(JSON_VALUES),
            "failed_records": 2,
        }

    def build_expected_entry(entry: dict) -> dict:
        return {
            name: coerce_to_sql_type(value, "string" if name == "name" else "bigint")
            for name, value in entry.items()
        }

    reports = {
        str(n): [generate_entry() for _ in range(rng.randint(1, 3))] for n in range(300)
    }
    payloads = {
        update_id: entries[0] if len(entries) == 1 else entries
        for update_id, entries in reports.items()
    }
    events = [
        flow_event(
            0, "2024-03-01", flow_progress_details(expectations=body), update=update_id
        )
        for update_id, body in payloads.items()
    ]
    actual = dict(
        collect_rows(
            flow_summary(create_df(spark, "flow_events", events)),
            "update_id",
            "expectations",
        )
    )
    assert actual == {
        update_id: list(map(build_expected_entry, entries))
        for update_id, entries in reports.items()
    }


def test_timestamp_and_integer_parsing_matches_python(spark):
    rng = random.Random(8)

    def build_expected_row(cell: str) -> tuple[str, datetime | None, int | None]:
        text = cell.strip(" ")
        try:
            timestamp = (
                utc_datetime(text)
                if re.fullmatch(
                    r"\d{4}-\d\d-\d\d( [01]\d:\d\d:\d\d| 2[0-3]:\d\d:\d\d)?", text
                )
                else None
            )
        except ValueError:
            timestamp = None
        return (
            cell,
            timestamp,
            (
                coerce_to_sql_type(int(text), "int")
                if re.fullmatch(r"[+-]?\d+", text)
                else None
            ),
        )

    valid_values = (
        "2024-02-29",
        "2023-12-31 23:59:59",
        "2000-01-01",
        "7",
        "-12",
        "2147483647",
    )
    cells = {
        (mutate_text(rng, rng.choice(valid_values), "0123456789 +-.:Te\t"),)
        for _ in range(20_000)
    }
    parsed_df = create_df(spark, "cell string", sorted(cells)).select(
        "cell", cell_instant("cell"), whole_number("cell")
    )
    assert [
        row for row in collect_rows(parsed_df) if row != build_expected_row(row[0])
    ] == []
