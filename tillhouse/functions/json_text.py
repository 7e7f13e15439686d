"""Column expressions for JSON objects stored as strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def to_json_object(*fields: Column | str) -> Column:
    """Serialize columns to a JSON object, keeping nulls. Timestamps are ISO 8601 in UTC with microsecond precision."""
    return F.to_json(F.struct(*fields), _WRITE_OPTIONS)


def is_single_json_value(column: str) -> str:
    """Return a SQL predicate that checks for exactly one JSON value, since Spark's parsers ignore trailing content.

    Trailing content can close one wrapper early, but never both an array and an object, so both are checked.
    """
    in_array = f"'[' || {column} || ']'"
    in_object = f"""'{{"":' || {column} || '}}'"""
    return f"(json_array_length({in_array}) = 1 AND array_size(json_object_keys({in_object})) = 1) IS TRUE"


def with_default_field(column: str, name: str, value: str) -> Column:
    """Add `name` to a JSON object if missing and sort the keys. Input that is not a JSON object is treated as `{}`."""
    map_type = "map<string,variant>"
    parsed_json = F.when(F.expr(is_single_json_value(column)), F.try_parse_json(column))
    fields = F.coalesce(
        F.try_variant_get(parsed_json, "$", map_type), F.create_map().cast(map_type)
    )
    default_entry = F.create_map(F.lit(name), F.lit(value).cast("variant"))
    merged_fields = F.when(F.map_contains_key(fields, name), fields).otherwise(
        F.map_concat(fields, default_entry)
    )
    # Variants store the fields of every object sorted by key.
    return F.to_json(F.to_variant_object(merged_fields))
