"""Equivalent DuckDB SQL for the queries, used to verify the Spark results independently."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_CTES_PATH = Path(__file__).with_name("parsed_tables.sql")


def load_equivalent_sql(query: Callable) -> str | None:
    """Load the ``.sql`` file next to a query as one statement over the data folder's tables, or None if missing."""
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return with_shared_ctes(sql_path.read_text("utf-8")) if sql_path.exists() else None


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs (parsed dates, valid phone numbers, etc.) to a SQL statement."""
    return f"{_SHARED_CTES_PATH.read_text('utf-8')}SELECT * FROM (\n{statement})"
