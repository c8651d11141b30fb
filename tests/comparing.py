"""Helpers for comparing Spark results with DuckDB results and with each other."""

import json
import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillflow.schemas import TABLE_SCHEMAS

SPARK_TYPES = {
    "VARCHAR": "string",
    "JSON": "string",
    "INTEGER": "int",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB query. JSON is compared after parsing."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        types = [str(dtype) for dtype in relation.types]
        names = relation.columns
        expected = relation.fetchall()
    assert result.dtypes == [
        (name, SPARK_TYPES.get(dtype, dtype.lower()))
        for name, dtype in zip(names, types)
    ]

    def parse_json_columns(rows):
        return [
            [
                json.loads(value) if dtype == "JSON" else value
                for value, dtype in zip(row, types)
            ]
            for row in rows
        ]

    assert_same_rows(
        parse_json_columns(collect_sorted_rows(result)), parse_json_columns(expected)
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps in UTC regardless of the system time zone."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, with a tolerance for floating-point summation error."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(row):
    key_parts = [
        (value is not None, value)
        for value in row
        if not isinstance(value, (dict, list))
    ]
    return [
        (2, 0) if value != value else (is_not_null, value)
        for is_not_null, value in key_parts
    ]


def _values_match(actual, wanted) -> bool:
    if isinstance(actual, float) and isinstance(wanted, (float, int)):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-7) or (
            actual != actual and wanted != wanted
        )
    if isinstance(actual, dict) and isinstance(wanted, dict):
        return actual.keys() == wanted.keys() and all(
            _values_match(actual[key], wanted[key]) for key in actual
        )
    if isinstance(actual, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(actual) == len(wanted) and all(map(_values_match, actual, wanted))
    return actual == wanted
