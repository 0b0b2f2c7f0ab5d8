"""Installation lead time and backlog metrics. Referrals are deduplicated, and durations are in calendar days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vouchbook.functions.columns import explode_rows, sum_or_zero
from vouchbook.functions.dates import to_calendar_date, days_between, truncate_to_month
from vouchbook.operators.calendar import fill_missing_days, cumulative_window
from vouchbook.operators.normalize import (
    select_distinct_referrals,
    has_malformed_date,
    parse_dates,
)
from vouchbook.schema import CHANNEL, CREATED, INSTALLED, SITE_STATE, SUBSCRIPTION_ID

LEAD_DAYS = "lead_days"


def with_lead_days(sheet_df: DataFrame) -> DataFrame:
    """Parse dates, drop rows with no creation date and add the lead time in days (null with no installation date)."""
    return (
        parse_dates(sheet_df)
        .where(F.col(CREATED).isNotNull())
        .withColumn(LEAD_DAYS, days_between(CREATED, INSTALLED))
    )


def compute_lead_time_stats(
    sheet_df: DataFrame, group_cols: Sequence[str] = (SITE_STATE, CHANNEL)
) -> DataFrame:
    """Compute mean, median, p90 and max lead time per group. Negative lead times are excluded and counted separately.

    The percentiles are exact. They are computed from a histogram of lead days, which avoids sorting the referrals.
    """
    lead_days = F.col(LEAD_DAYS)
    valid_lead_days = F.when(lead_days >= 0, lead_days)
    valid_count = F.when(lead_days >= 0, F.col("count"))
    window = Window.partitionBy(*group_cols)
    histogram_df = (
        select_distinct_referrals(
            with_lead_days(sheet_df).where(lead_days.isNotNull()),
            *group_cols,
            LEAD_DAYS,
        )
        .groupBy(*group_cols, LEAD_DAYS)
        .count()
        .withColumns(
            {
                "so_far": F.sum(valid_count).over(window.orderBy(lead_days)),
                "all": F.sum(valid_count).over(window),
            }
        )
    )

    def percentile(percent: int) -> Column:
        return F.min(F.when(F.col("so_far") * 100 >= F.col("all") * percent, lead_days))

    return histogram_df.groupBy(*group_cols).agg(
        sum_or_zero(F.when(lead_days < 0, F.col("count"))).alias("n_negative"),
        sum_or_zero(valid_count).alias("n_installed"),
        (F.sum(valid_lead_days * valid_count) / F.sum(valid_count)).alias("mean_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
        F.max(valid_lead_days).alias("max_days"),
    )


def compute_cohort_install_rates(
    sheet_df: DataFrame, horizons: Sequence[int]
) -> DataFrame:
    """Compute the share of referrals installed within each horizon (in days), per creation month."""
    horizon_counts = explode_rows(
        {
            "within_days": horizon,
            "n_referrals": F.count("*"),
            "n_installed": F.count_if(F.col(LEAD_DAYS).between(0, horizon)),
        }
        for horizon in horizons
    )
    return (
        select_distinct_referrals(
            with_lead_days(sheet_df),
            truncate_to_month(CREATED).alias("created_month"),
            LEAD_DAYS,
        )
        .groupBy("created_month")
        .agg(horizon_counts)
        .withColumn("installed_share", F.col("n_installed") / F.col("n_referrals"))
    )


def compute_daily_backlog(sheet_df: DataFrame, overdue_after_days: int) -> DataFrame:
    """Compute the daily installation backlog of referred subscribers: number waiting, number overdue and mean wait.

    Wait intervals are not exploded into one row per day. Each emits a delta when it starts, becomes overdue and ends,
    and cumulative sums of those deltas give the daily metrics.
    """
    subscribers_df = with_lead_days(sheet_df).where(
        F.col(SUBSCRIPTION_ID).isNotNull() & ~has_malformed_date()
    )
    referrals_df = select_distinct_referrals(
        subscribers_df, to_calendar_date(CREATED).alias("start"), LEAD_DAYS
    )
    intervals_df = referrals_df.groupBy("start", LEAD_DAYS).count()

    start_date = F.col("start")
    lead_days = F.col(LEAD_DAYS)
    n_referrals = F.col("count")
    end_date = F.date_add(start_date, F.when(lead_days < 0, 0).otherwise(lead_days))
    overdue_delta = (lead_days.isNull() | (lead_days > overdue_after_days)).cast("int")
    day_col = "backlog_day"
    deltas = explode_rows(
        [
            {day_col: start_date, "waiting": 1, "overdue": 0},
            {
                day_col: F.date_add(start_date, overdue_after_days + 1),
                "waiting": 0,
                "overdue": overdue_delta,
            },
            {day_col: end_date, "waiting": -1, "overdue": -overdue_delta},
        ]
    )
    daily_df = (
        intervals_df.select(start_date, n_referrals, deltas)
        .groupBy(day_col)
        .agg(
            F.sum(n_referrals * F.col("waiting")).alias("waiting"),
            F.sum(n_referrals * F.col("overdue")).alias("overdue"),
            F.sum(n_referrals * F.col("waiting") * F.unix_date(start_date)).alias(
                "start_days"
            ),
            F.max(start_date).alias("last_start"),
        )
        .withColumn("last_start", F.max("last_start").over(Window.partitionBy()))
        .where(F.col(day_col) <= F.col("last_start"))
        .drop("last_start")
    )
    n_waiting, n_overdue, start_days_sum = (
        F.sum(delta_col).over(cumulative_window(day_col))
        for delta_col in ("waiting", "overdue", "start_days")
    )
    return fill_missing_days(daily_df, day_col).select(
        day_col,
        n_waiting.alias("n_waiting"),
        n_overdue.alias("n_overdue"),
        F.try_divide(
            n_waiting * F.unix_date(day_col) - start_days_sum, n_waiting
        ).alias("mean_wait_days"),
    )
