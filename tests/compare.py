"""Helpers for comparing result tables with each other and with reference SQL output."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from casecast.plans.sql import build_query


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def run_reference_sql(analysis: str, data_dir: str) -> pa.Table:
    """Run an analysis's reference SQL query against the tables in ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        return pa.table(connection.sql(build_query(analysis)).arrow())


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that the tables have the same rows in any order, within floating-point tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]

    def sort_rows(table: pa.Table) -> list[dict]:
        return sorted(
            table.to_pylist(),
            key=lambda row: repr([row[name] for name in sort_columns]),
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
