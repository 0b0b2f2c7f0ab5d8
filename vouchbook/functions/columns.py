"""Column helpers shared across jobs."""

from __future__ import annotations

import itertools
import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote a column name for SQL. Sheet headers may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column_named(name: str) -> Column:
    """Reference a column by its literal name, escaping special characters."""
    return F.col(quote_identifier(name))


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Generate a temporary column name that does not collide with any column in ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in itertools.count()
        if (name := f"_{prefix}{suffix}") not in existing_names
    )


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine any number of conditions with AND."""
    return reduce(operator.and_, conditions, F.lit(True))


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expensive ``withColumn`` expression so downstream filters do not recompute it.

    Spark inlines a column's expression into every predicate on that column, but never through a generator. Filters on
    other columns are still pushed down to the scan.
    """
    return F.explode(F.array(expr))


def explode_rows(rows: Iterable[Mapping[str, Any]]) -> Column:
    """Expand each input row into multiple rows, each defined by a mapping of names to columns or literals."""
    return F.inline(
        F.array(
            *(
                F.struct(*(F.lit(value).alias(name) for name, value in row.items()))
                for row in rows
            )
        )
    )


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate pre-counted values to their non-null mode, breaking ties by the smallest value."""
    return F.min(
        F.when(F.col(value_col).isNotNull(), F.struct(-F.col(count_col), value_col))
    )[value_col]


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))
