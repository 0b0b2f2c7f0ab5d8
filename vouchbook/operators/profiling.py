"""Profile the unfiltered referral sheet: filter values, date range and column statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchbook.functions.columns import column_named, most_frequent, sum_or_zero
from vouchbook.functions.dates import truncate_to_day
from vouchbook.operators.normalize import (
    filter_dated_rows,
    has_malformed_date,
    ids_to_string,
    parse_dates,
)
from vouchbook.schema import CREATED, CATEGORICAL_COLUMNS, SHEET_COLUMNS


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of a column, including null, preserving its data type."""
    return df.select(column_named(column)).distinct()


def facet_values(
    sheet_df: DataFrame, facets: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Return the distinct ``(facet, facet_value)`` filter options, including null values, in a single scan."""
    string_cols = [column_named(facet).cast("string").alias(facet) for facet in facets]
    return (
        sheet_df.select(*string_cols)
        .distinct()
        .unpivot([], None, "facet", "facet_value")
        .distinct()
    )


def date_bounds(sheet_df: DataFrame) -> DataFrame:
    """Return one row with the min and max creation time, the default date range and the number of rows it excludes.

    The default range ends at 00:00 on the last day, so it excludes the ``n_after_end`` rows created later that day.
    """
    daily_df = (
        filter_dated_rows(sheet_df)
        .groupBy(truncate_to_day(CREATED).alias("day"))
        .agg(
            F.min(CREATED).alias("first"),
            F.max(CREATED).alias("last"),
            F.count_if(F.col(CREATED) > truncate_to_day(CREATED)).alias(
                "after_midnight"
            ),
        )
    )
    return daily_df.agg(
        F.min("first").alias("min_date"),
        F.max("last").alias("max_date"),
        F.min("day").alias("start_date"),
        F.max("day").alias("end_date"),
        F.coalesce(F.max_by("after_midnight", "day"), F.lit(0)).alias("n_after_end"),
    )


def validate_dates(sheet_df: DataFrame) -> DataFrame:
    """Return a one-row validation summary. ``is_valid`` requires at least one creation date and no malformed dates."""
    totals_df = parse_dates(sheet_df).agg(
        F.count("*").alias("n_rows"),
        F.count(CREATED).alias("n_dated"),
        F.count_if(has_malformed_date()).alias("n_malformed"),
    )
    return totals_df.withColumn(
        "is_valid", (F.col("n_dated") > 0) & (F.col("n_malformed") == 0)
    )


def column_profile(
    sheet_df: DataFrame, columns: Sequence[str] = SHEET_COLUMNS
) -> DataFrame:
    """Profile each column as a string: null, blank and distinct counts, most frequent value and maximum length."""
    value = F.col("value")
    frequency = F.col("frequency")
    frequencies_df = (
        ids_to_string(sheet_df, columns)
        .select(F.posexplode(F.array(*columns)).alias("position", "value"))
        .groupBy("position", "value")
        .agg(F.count("*").alias("frequency"))
    )
    # Placeholder rows ensure every column appears in the profile even when the input is empty.
    placeholders_df = sheet_df.sparkSession.range(
        0, len(columns), numPartitions=1
    ).toDF("position")
    return (
        frequencies_df.unionByName(placeholders_df, allowMissingColumns=True)
        .groupBy(F.lit(list(columns))[F.col("position")].alias("column_name"))
        .agg(
            sum_or_zero(F.when(value.isNull(), frequency)).alias("n_null"),
            sum_or_zero(F.when(F.trim(value) == "", frequency)).alias("n_blank"),
            F.count(value).alias("n_distinct"),
            most_frequent("value", "frequency").alias("top_value"),
            F.max(F.when(value.isNotNull(), frequency)).alias("top_count"),
            F.max(F.length(value)).alias("max_length"),
        )
    )
