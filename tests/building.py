"""Helpers for building test data and collecting results."""

from __future__ import annotations

import io
import json
import uuid
from collections import Counter
from collections.abc import Mapping, Sequence
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.archive import TABLE_SCHEMAS
from tillhouse.sources.literal import create_literal_df

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    TABLE_SCHEMAS["flow_events"]["origin"]: pa.struct(
        dict.fromkeys(["pipeline_id", "update_id", "flow_name"], pa.string())
    ),
}


def utc_datetime(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def create_df(spark: SparkSession, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    """Create a DataFrame. `schema` is an archive table name or a string of the form "name type, name type"."""
    fields = TABLE_SCHEMAS.get(schema) or dict(
        column.split() for column in schema.split(", ")
    )
    return create_literal_df(spark, rows, fields)


def collect_rows(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving order, with timestamps in UTC."""
    table = (rows.select(*columns) if columns else rows).toArrow()
    return [tuple(row.values()) for row in table.to_pylist()]


def collect_row_counts(rows: DataFrame | Sequence[tuple], *columns: str) -> Counter:
    """Count the occurrences of each row, for order-insensitive comparisons that include duplicates."""
    return Counter(
        collect_rows(rows, *columns) if isinstance(rows, DataFrame) else rows
    )


def get_query_plan(rows: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        rows.explain("formatted")
    return buffer.getvalue()


def write_archive(archive_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write a Parquet archive and return its path. Omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        append_to_archive(archive_dir, table_name, tables.get(table_name, []))
    return str(archive_dir)


def append_to_archive(
    archive_dir: object, table_name: str, rows: Sequence[tuple]
) -> None:
    """Append rows to an archive table as a new Parquet file."""
    schema = pa.schema(
        {
            name: _ARROW_TYPES[sql_type]
            for name, sql_type in TABLE_SCHEMAS[table_name].items()
        }
    )
    table_dir = Path(str(archive_dir), f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    # Write to a temporary file and rename it atomically so a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(records, schema), table_dir / "_draft")
    (table_dir / "_draft").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def transaction_row(
    transaction_date="2024-03-01",
    product="1",
    customer="c1",
    store="s1",
    quantity="1",
    loaded="2024-03-03",
    stock=None,
):
    return (
        transaction_date,
        stock,
        product,
        customer,
        store,
        quantity,
        f"till_{loaded[:10]}.csv",
        utc_datetime(loaded),
    )


def store_row(
    store,
    loaded,
    name="Shop",
    region="r1",
    city="Ash",
    state="North",
    phone=None,
    kind="corner",
    file="a",
):
    return store, region, name, city, state, phone, kind, file, utc_datetime(loaded)


def document_row(doc_id: str, exported_at: str, body: dict | str) -> tuple:
    return doc_id, utc_datetime(exported_at), _text(body)


def kafka_row(
    offset: int,
    payload: dict | bytes | None,
    partition: int = 0,
    read: str = "2024-03-02",
) -> tuple:
    value = json.dumps(payload).encode() if isinstance(payload, dict) else payload
    return (
        None,
        value,
        "topic",
        partition,
        offset,
        utc_datetime(read),
        1,
        utc_datetime(read),
    )


def order(sold_at: str = "2024-03-01T10:00:00Z", **overrides) -> dict:
    defaults = {
        "order_id": "o1",
        "product_id": "1",
        "customer_id": "c1",
        "store_id": "s1",
        "quantity": 1,
        "unit_price": 2,
    }
    return (
        defaults | {"transaction_date": sold_at, "event_timestamp": sold_at} | overrides
    )


def inventory_reading(event_time: str | None, level: object, **overrides) -> dict:
    defaults = {
        "event_id": "e",
        "store_id": "s1",
        "product_id": "1",
        "reorder_threshold": 20,
        "restock_flag": False,
    }
    return defaults | {"stock_level": level, "event_timestamp": event_time} | overrides


def flow_event(
    event_id,
    timestamp,
    details,
    flow="main.clean.orders",
    update="u1",
    job="job-0001-a",
    text="",
    kind=None,
):
    origin = {"pipeline_id": job, "update_id": update, "flow_name": flow}
    return (
        event_id,
        utc_datetime(timestamp),
        kind or "flow_progress",
        text,
        origin,
        _text(details),
    )


def flow_progress_details(
    status: str = "RUNNING", rows: object = None, expectations: object = None
) -> dict:
    data_quality = {"expectations": expectations}
    return {
        "flow_progress": {
            "status": status,
            "metrics": {"num_output_rows": rows},
            "data_quality": data_quality,
        }
    }


def audit_row(
    timestamp,
    status="SUCCESS",
    records=1,
    seconds=1.0,
    error="",
    metadata="{}",
    step="load",
    job="nightly",
    env="dev",
):
    return (
        utc_datetime(timestamp),
        env,
        job,
        step,
        status,
        records,
        seconds,
        error,
        _text(metadata),
    )


def _text(payload: dict | str | None) -> str | None:
    return (
        json.dumps(payload, ensure_ascii=False)
        if isinstance(payload, dict)
        else payload
    )
