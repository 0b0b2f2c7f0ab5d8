"""Helpers for comparing results regardless of row order."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from tests.support.tables import TABLES
from vouchbook.plans.sql import with_shared_ctes

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def assert_same_rows(actual: DataFrame | Iterable, expected: Iterable) -> None:
    actual_counts = Counter(
        map(
            _normalize_value,
            actual.collect() if isinstance(actual, DataFrame) else actual,
        )
    )
    expected_counts = Counter(map(_normalize_value, expected))
    unexpected = list((actual_counts - expected_counts).elements())[:3]
    missing = list((expected_counts - actual_counts).elements())[:3]
    assert (
        not unexpected and not missing
    ), f"unexpected: {str(unexpected)[:900]}\nabsent: {str(missing)[:900]}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    with _connect_duckdb(data_dir) as conn:
        expected = conn.sql(sql)
        assert actual.dtypes == [
            (name, _SPARK_TYPES[str(duckdb_type)])
            for name, duckdb_type, *_ in expected.description
        ]
        assert_same_rows(actual, expected.fetchall())


def run_reference_sql(sql: str, data_dir: str) -> pd.DataFrame:
    """Run a query in DuckDB with the shared CTEs available and return a pandas DataFrame."""
    with _connect_duckdb(data_dir) as conn:
        return conn.sql(with_shared_ctes(sql)).df()


def collect_sorted_column(df: DataFrame, column: str) -> list:
    """Collect a column's values in ascending order, nulls first."""
    return sorted(
        (row[0] for row in df.select(column).collect()),
        key=lambda value: (value is not None, value),
    )


def _connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    conn = duckdb.connect()
    for table in TABLES:
        conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return conn


def _normalize_value(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return f"{value:.10g}" if isinstance(value, float) else value
