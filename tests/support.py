"""Helpers for comparing Spark results with DuckDB queries over the same Parquet files."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillflow.schema import TABLES_BY_NAME
from tillflow.sources.dataset import FEED_SCHEMAS

_DUCKDB_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
}


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in (*TABLES_BY_NAME, *FEED_SCHEMAS):
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def frozen(value):
    """Make a value hashable by recursively converting structs and lists to tuples."""
    if isinstance(value, dict):
        return tuple(map(frozen, value.values()))
    return tuple(map(frozen, value)) if isinstance(value, (list, tuple)) else value


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows in a deterministic order, using Arrow so the Python process's time zone cannot shift timestamps."""
    return sorted(map(frozen, df.toArrow().to_pylist()), key=repr)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal ignoring order, comparing doubles with a relative tolerance of 1e-9."""

    def mask_floats(row: tuple) -> tuple:
        return tuple("double" if isinstance(value, float) else value for value in row)

    actual_counts = Counter(map(mask_floats, actual))
    expected_counts = Counter(map(mask_floats, expected))
    assert (
        actual_counts == expected_counts
    ), f"unexpected {list(actual_counts - expected_counts)[:3]}, missing {list(expected_counts - actual_counts)[:3]}"
    sorted_results = (
        sorted(rows, key=lambda row: repr(mask_floats(row)))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_results):
        float_pairs = (
            (a, b) for a, b in zip(actual_row, expected_row) if isinstance(a, float)
        )
        assert all(
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) for a, b in float_pairs
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that `df` has the same column names, types and rows as the result of running `sql` in DuckDB."""
    expected = connect_duckdb(data_dir).sql(sql)
    assert df.columns == expected.columns
    for (name, data_type), expected_type in zip(df.dtypes, map(str, expected.types)):
        if "STRUCT" not in expected_type:
            assert data_type == _DUCKDB_TYPES.get(
                expected_type, expected_type.lower()
            ), name
    assert_same_rows(
        collect_sorted_rows(df), [frozen(row) for row in expected.fetchall()]
    )
