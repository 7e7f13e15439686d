"""Helpers for comparing a Spark job's output with its DuckDB reference query."""

from __future__ import annotations

import json
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_duckdb_query(archive_dir: object, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(str(archive_dir)).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(
    result_df: DataFrame,
    archive_dir: object,
    query: str,
    json_columns: tuple[str, ...] = (),
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Doubles use a tolerance as summation order may vary."""
    actual = result_df.toArrow()
    expected = run_duckdb_query(archive_dir, query)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"Spark gives {actual.schema}, DuckDB {expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"Spark gives {actual.num_rows} rows, DuckDB {expected.num_rows}"
    actual_sorted = _sort_for_comparison(actual, json_columns)
    expected_sorted = _sort_for_comparison(expected, json_columns)
    row_matches = np.logical_and.reduce(
        [
            _null_safe_equal(actual_sorted[name], expected_sorted[name])
            for name in actual_sorted.column_names
        ]
    )
    first_mismatch = np.flatnonzero(~row_matches)[:1]
    assert (
        row_matches.all()
    ), f"Spark gives {actual_sorted.take(first_mismatch).to_pylist()}, DuckDB {expected_sorted.take(first_mismatch).to_pylist()}"


def _get_column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def _sort_for_comparison(table: pa.Table, json_columns: tuple[str, ...]) -> pa.Table:
    """Convert columns to sortable types, then sort by exact-valued columns first and floating-point columns last."""

    def to_sortable_column(name: str) -> pa.Array | pa.ChunkedArray:
        column = table[name]
        if name in json_columns:
            return pa.array(
                [
                    json.dumps(json.loads(text), sort_keys=True)
                    for text in column.to_pylist()
                ],
                pa.string(),
            )
        if pa.types.is_nested(column.type):
            return pa.array([repr(value) for value in column.to_pylist()], pa.string())
        return column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column

    columns = {name: to_sortable_column(name) for name in table.column_names}
    float_keys = {
        name: pc.round(column, 6)
        for name, column in columns.items()
        if pa.types.is_floating(column.type)
    }
    sort_keys = {
        name: column for name, column in columns.items() if name not in float_keys
    } | float_keys
    return pa.table(columns).take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )


def _null_safe_equal(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    both_null = pc.and_(actual.is_null(), expected.is_null()).to_numpy()
    if pa.types.is_floating(actual.type):
        return both_null | np.isclose(
            actual.to_numpy(), expected.to_numpy(), rtol=1e-10, atol=1e-9
        )
    return both_null | pc.equal(actual, expected).fill_null(False).to_numpy()
