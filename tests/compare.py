"""Helpers for comparing query results against DuckDB or against expected rows defined in a test."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TOLERANCE = 1e-9


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples, with timezone-aware timestamps converted to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sort_rows(tuple(map(_normalize_value, row)) for row in zip(*values))


def to_sorted_dicts(result: DataFrame | pa.Table) -> list[dict]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [dict(zip(table.column_names, row)) for row in to_sorted_rows(table)]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort by non-float values first, so that floating-point error cannot reorder rows."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) for value in row if not isinstance(value, float | list)
        ]
        return exact_values, [
            f"{value:.6e}" for value in row if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def assert_rows_equal(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert _values_equal(got, wanted), f"\n     got {got}\nexpected {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result is non-empty and matches the DuckDB query's column names, types and rows."""
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert [_format_type(field.type) for field in actual.schema] == [
        _format_type(field.type) for field in expected.schema
    ]
    assert_rows_equal(to_sorted_rows(actual), to_sorted_rows(expected))
    assert actual.num_rows


def _normalize_value(value: object) -> object:
    return (
        value.astimezone(UTC) if isinstance(value, datetime) and value.tzinfo else value
    )


def _format_type(data_type: pa.DataType) -> str:
    if pa.types.is_timestamp(data_type):
        return "instant" if data_type.tz else "wall clock"
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float | int):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(
            got, wanted, rel_tol=TOLERANCE, abs_tol=TOLERANCE
        )
    if isinstance(got, list | tuple) and isinstance(wanted, Sequence):
        return len(got) == len(wanted) and all(map(_values_equal, got, wanted))
    return got == wanted
