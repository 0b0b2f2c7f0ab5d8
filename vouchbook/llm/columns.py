"""Helpers for adding columns to document DataFrames with arbitrary schemas."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchbook.functions.columns import unique_column_name


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing columns of the same name."""
    temp_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_col, struct)
    return struct_df.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def let(expr: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``expr`` once and pass it to ``body``, so Spark does not recompute it per element inside a lambda."""
    return F.transform(F.array(expr), lambda value: body(value))[0]


def text_or_empty() -> Column:
    """Return the ``text`` column, replacing nulls with empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def digest(text: Column) -> Column:
    """Return the first 16 bytes of the text's SHA-256 hash, for use as a join or grouping key."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))
