"""Referral trends. As in the report, counts cover dated rows, include duplicates and group by exact referrer name."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchbook.functions.columns import sum_or_zero
from vouchbook.functions.dates import to_calendar_date, truncate_to_month
from vouchbook.operators.calendar import (
    fill_missing_days,
    trailing_days_window,
    cumulative_window,
)
from vouchbook.operators.normalize import filter_dated_rows
from vouchbook.operators.ranking import (
    count_by,
    top_n_per_group,
    with_competition_ranks,
)
from vouchbook.schema import COUNT, CREATED, REFERRER

Period = tuple[date, date]


def rank_monthly_referrers(sheet_df: DataFrame, places: int) -> DataFrame:
    """Return the top referrers per month and their share of that month's rows with a non-null referrer."""
    counts_df = count_by(
        filter_dated_rows(sheet_df).withColumn(
            "created_month", truncate_to_month(CREATED)
        ),
        within=["created_month"],
    )
    totals_df = counts_df.groupBy("created_month").agg(F.sum(COUNT).alias("total"))
    return (
        top_n_per_group(counts_df, "created_month", places)
        .join(totals_df, "created_month")
        .withColumn("month_share", F.col(COUNT) / F.col("total"))
        .drop("total")
    )


def compare_periods(sheet_df: DataFrame, before: Period, after: Period) -> DataFrame:
    """Return each referrer's count and rank in two inclusive date ranges, with period-over-period growth."""
    in_before = to_calendar_date(CREATED).between(*before)
    in_after = to_calendar_date(CREATED).between(*after)
    counts_df = (
        filter_dated_rows(sheet_df)
        .where(F.col(REFERRER).isNotNull() & (in_before | in_after))
        .groupBy(REFERRER)
        .agg(
            F.count_if(in_before).alias("cuenta_before"),
            F.count_if(in_after).alias("cuenta_after"),
        )
    )
    ranked_df = with_competition_ranks(
        counts_df, rank_before="cuenta_before", rank_after="cuenta_after"
    )
    return ranked_df.withColumn(
        "growth",
        F.try_divide(F.col("cuenta_after") - F.col("cuenta_before"), "cuenta_before"),
    )


def compute_daily_trend(sheet_df: DataFrame) -> DataFrame:
    """Compute daily row counts, rolling 7-day and cumulative totals, and first-time referrers, filling date gaps."""
    day_col = "created_day"
    # Grouping sets compute both the daily row counts and each referrer's first day in a single scan.
    grouped_df = (
        filter_dated_rows(sheet_df)
        .withColumn("day", to_calendar_date(CREATED))
        .groupingSets([["day"], [REFERRER]], "day", REFERRER)
        .agg(
            F.count("*").alias("rows"), to_calendar_date(F.min(CREATED)).alias(day_col)
        )
    )
    daily_df = grouped_df.groupBy(day_col).agg(
        sum_or_zero(F.when(F.col("day").isNotNull(), F.col("rows"))).alias("n_rows"),
        F.count(REFERRER).alias("n_new_referrers"),
    )
    return fill_missing_days(daily_df, day_col).select(
        day_col,
        "n_rows",
        F.sum("n_rows").over(trailing_days_window(day_col, 7)).alias("n_last_7_days"),
        F.sum("n_rows").over(cumulative_window(day_col)).alias("n_to_date"),
        "n_new_referrers",
    )
