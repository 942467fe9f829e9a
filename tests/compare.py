"""Helpers for order-insensitive result comparison and for running DuckDB SQL against a data directory."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from airledger.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str, **extra_tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.sql(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    """Convert the result to an Arrow table with timezone-naive UTC timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        c.cast(pa.timestamp("us")) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as tuples in ascending order, with nulls first and NaN last."""
    table = to_arrow_table(result)
    table = table.select(columns) if columns else table
    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=_value_sort_key
    )


def assert_rows(
    result: DataFrame | pa.Table | list[tuple], expected: list[tuple]
) -> None:
    """Assert that the rows match in any order, counting duplicates and allowing for floating-point error."""
    rows = result if isinstance(result, list) else sorted_rows(result)
    actual_counts = Counter(map(_value_sort_key, rows))
    expected_counts = Counter(map(_value_sort_key, expected))
    extra, missing = (
        sorted((a - b).elements(), key=_row_sort_key)
        for a, b in ((actual_counts, expected_counts), (expected_counts, actual_counts))
    )
    differences = [(a, b) for a, b in zip(extra, missing) if not _is_close(a, b)]
    assert len(rows) == len(
        expected
    ), f"{len(rows)} rows for {len(expected)}; extra {extra[:2]}, missing {missing[:2]}"
    assert (
        not differences
    ), f"{len(differences)} rows differ, first (found, expected): {differences[0]}"


def assert_same(result: DataFrame | pa.Table, expected: DataFrame | pa.Table) -> None:
    """Assert that the column names, types and rows match."""
    result = to_arrow_table(result)
    expected = to_arrow_table(expected)
    assert _column_types(result) == _column_types(expected)
    assert_rows(result, sorted_rows(expected))


def _column_types(table: pa.Table) -> list[tuple]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def _value_sort_key(value):
    """Return a hashable sort key for a column value, handling nulls, NaN and nested values."""
    if isinstance(value, dict):
        value = tuple(value.values())
    if isinstance(value, (list, tuple)):
        return (1, tuple(map(_value_sort_key, value)))
    if value is None:
        return (0, "null")
    return (2, "NaN") if value != value else (1, value)


def _row_sort_key(row: tuple) -> list:
    """Return a sort key that compares non-float values first, so floating-point error does not reorder rows."""
    return [
        [
            cell for cell in row[1] if not isinstance(cell[1], float) and cell[0] == 1
        ].__repr__(),
        row,
    ]


def _is_close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
