"""Parse JSON payloads into typed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.json_text import is_single_json_value
from tillhouse.functions.times import iso_instant
from tillhouse.sources.schemas import Fields, to_ddl, quote_identifier

READABLE_COLUMN = "is_readable"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_suspect",
}

# Fast path: in most payloads the only closing brace is the last character. They can't escape the wrapper, so one parse is enough.
_IS_FLAT = "startswith(_text, '{') AND instr(_text, '}') = length(_text)"

# The parser flags both type mismatches and malformed syntax within a field as corrupt. A second parse distinguishes them.
_IS_READABLE = f"""
    _closed IS TRUE AND _body IS NOT NULL AND ({_IS_FLAT} OR {is_single_json_value("_text")})
    AND (_suspect IS NULL OR try_parse_json(_suspect) IS NOT NULL)
"""


def with_json_fields(
    df: DataFrame, json_col: Column | str, fields: Fields
) -> DataFrame:
    """Parse the declared top-level fields of a JSON object into columns, and add an `is_readable` flag.

    A missing or mistyped field becomes null without affecting the others. Numbers in string fields keep their
    original digits, and timestamps are parsed from ISO 8601 strings. Anything other than a single complete object
    is flagged as unreadable, with all fields null.
    """
    json_col = F.col(json_col) if isinstance(json_col, str) else json_col
    timestamp_fields = {
        name for name, sql_type in fields.items() if sql_type == "timestamp"
    }
    body_schema = to_ddl(
        {
            name: "string" if name in timestamp_fields else sql_type
            for name, sql_type in fields.items()
        }
    )
    # On its own, from_json accepts trailing garbage and partially parses some truncated records. With a wrapper
    # object, both cases stop the parser before it reaches `_closed`.
    wrapped = F.concat(F.lit('{"_body":'), "_text", F.lit(',"_closed":true}'))
    parsed = F.from_json(
        wrapped,
        f"_body struct<{body_schema}>, _closed boolean, _suspect string",
        _STRICT_JSON_OPTIONS,
    )
    # The generator blocks predicate pushdown. Otherwise, each pushed-down filter would parse the JSON again.
    expanded = df.withColumn("_text", json_col).select("*", F.inline(F.array(parsed)))
    field_exprs = {
        name: f"if({READABLE_COLUMN}, _body.{quote_identifier(name)}, NULL)"
        for name in fields
    }
    columns = {
        name: iso_instant(sql) if name in timestamp_fields else F.expr(sql)
        for name, sql in field_exprs.items()
    }
    flagged = expanded.withColumn(READABLE_COLUMN, F.expr(_IS_READABLE))
    return flagged.withColumns(columns).drop("_text", "_body", "_closed", "_suspect")
