"""Helpers for comparing Spark results with reference SQL definitions or expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from revloom.queries.catalog import sql_definition
from revloom.sources.schemas import STORED_SCHEMAS

_SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "DATE": "date",
    "BOOLEAN": "boolean",
    "TIMESTAMP": "timestamp_ntz",
}


def run_sql(folder: str, statement: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB statement against the tables in ``folder`` and return its columns and rows."""
    with duckdb.connect() as connection:
        for name in STORED_SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        result = connection.execute(statement)
        columns = [
            (name, _SPARK_TYPES.get(str(dtype)))
            for name, dtype, *_ in result.description
        ]
        return columns, result.fetchall()


def run_sql_definition(folder: str, name: str) -> list[dict]:
    """Run the SQL definition ``name`` and return its rows as dictionaries."""
    columns, rows = run_sql(folder, sql_definition(name))
    return [dict(zip(dict(columns), row)) for row in rows]


def _sort_key(row: tuple) -> tuple:
    non_floats = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that two collections contain the same rows, including duplicates, in any order."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, folder: str, name: str) -> None:
    """Assert that ``actual`` has the columns, types and rows of the SQL definition ``name``."""
    columns, rows = run_sql(folder, sql_definition(name))
    assert actual.dtypes == columns, f"{actual.dtypes} != {columns}"
    assert_rows_equal(actual, rows)
