"""Helpers for comparing Spark results against DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "VARCHAR": "string",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with one view per table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
        )
    return connection


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def rows_of(frame: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    return sorted(map(tuple, frame.collect()), key=_sort_key)


def assert_matches_sql(
    frame: DataFrame, data_dir: str, sql: str, tolerance: float = 0.0
) -> None:
    """Assert that column names, types and rows match the DuckDB result, ignoring row order."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [_SPARK_TYPES[str(sql_type)] for sql_type in expected.types]
        assert frame.dtypes == list(zip(expected.columns, expected_types))
        try:
            assert_same_rows(rows_of(frame), expected.fetchall(), tolerance)
        except AssertionError as error:
            error.add_note(f"on the tables in {data_dir}")
            raise


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], tolerance: float = 0.0
) -> None:
    """Assert that rows match, ignoring order. Doubles may differ by the relative ``tolerance``."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            _is_close(left, right, tolerance)
            for left, right in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def _is_close(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance)
    return left == right


def _sort_key(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]
