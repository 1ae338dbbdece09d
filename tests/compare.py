"""Helpers for comparing DataFrames with each other and with DuckDB query results."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from matchlens.sources.tables import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            if (file := Path(data_dir, f"{name}.parquet")).exists():
                connection.read_parquet(str(file)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def to_sorted_rows(table: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples, sorted by a key that tolerates floating-point rounding error."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*table.to_pydict().values(), strict=True)

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) for value in row if not isinstance(value, float | list)
        ]
        return exact_values, [
            round(value, 7) for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, table), key=sort_key)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    return actual == expected


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[Sequence]
) -> None:
    """Assert that both inputs have the same rows, in any order, within floating-point tolerance."""
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert actual_row == expected_row or _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    actual_table = actual.toArrow()
    expected = run_sql(sql, data_dir)
    assert (
        actual_table.schema.names == expected.schema.names
    ), f"{actual_table.schema.names} != {expected.schema.names}"
    assert [dtype.id for dtype in actual_table.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ], f"{actual_table.schema.types} != {expected.schema.types}"
    assert_same_rows(actual_table, expected)
