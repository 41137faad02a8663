"""Helpers for comparing Spark query results against reference SQL run in DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from lastro import crosscheck
from lastro.feeds import FEEDS, WAREHOUSE_TABLES
from lastro.schema import WORKBOOKS

ALL_TABLES = (*WAREHOUSE_TABLES, *(feed.raw for feed in FEEDS), WORKBOOKS)

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect_duckdb(folder: Path | str):
    """Open a DuckDB connection with each table in the folder registered as a view."""
    connection = duckdb.connect()
    for table in ALL_TABLES:
        path = Path(folder, table.folder)
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM read_parquet('{files}')"
            )
    return connection


def assert_matches_sql(result: DataFrame, query_name: str, folder: Path | str) -> None:
    """Assert that schema and rows match the reference SQL, ignoring row order and float rounding."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(crosscheck.statement(query_name))
        types = (str(dtype).lower() for dtype in expected.types)
        schema = [
            (c, _SPARK_TYPES.get(t, t))
            for c, t in zip(expected.columns, types, strict=True)
        ]
        assert result.dtypes == schema
        assert_same_rows(result.collect(), expected.fetchall())


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _row_sort_key(row: tuple) -> tuple:
    non_float_values = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return [(is_null, str(type(v)), v) for is_null, v in non_float_values], [
        value for value in row if isinstance(value, float)
    ]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
