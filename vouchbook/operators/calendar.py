"""Helpers for tables with one row per day. The date range bounds their size, so unpartitioned windows are safe."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def fill_missing_days(daily_df: DataFrame, date_col: str) -> DataFrame:
    """Add a row for each missing day between the first and last dates, with 0 in every other column."""
    gap_end = F.coalesce(
        F.date_sub(F.lead(date_col).over(Window.orderBy(date_col)), 1), F.col(date_col)
    )
    value_cols = [
        F.when(F.col("_day") == F.col(date_col), F.col(column))
        .otherwise(0)
        .alias(column)
        for column in daily_df.columns
        if column != date_col
    ]
    return (
        daily_df.withColumn("_until", gap_end)
        .withColumn(
            "_day", F.explode(F.sequence(F.lit(0), F.datediff("_until", date_col)))
        )
        .withColumn("_day", F.date_add(date_col, "_day"))
        .select(F.col("_day").alias(date_col), *value_cols)
    )


def trailing_days_window(date_col: str, n_days: int) -> WindowSpec:
    """Return a window of ``n_days`` calendar days ending on the current row's date."""
    return Window.orderBy(F.unix_date(date_col)).rangeBetween(1 - n_days, 0)


def cumulative_window(date_col: str) -> WindowSpec:
    """Return a window of all days up to and including the current row's date."""
    return Window.orderBy(F.unix_date(date_col)).rowsBetween(
        Window.unboundedPreceding, 0
    )
