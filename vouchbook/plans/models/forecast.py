"""Forecast referral volume per channel."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vouchbook.functions.dates import days_between
from vouchbook.operators.normalize import filter_dated_rows, select_distinct_referrals
from vouchbook.schema import CHANNEL, CREATED

_RECENT_WEEKS = 8
# Added to the denominator of the trend slope to damp the trend of channels with little history.
_DAMPING_WEEKS = 8
# Pseudo-count added to each weekday to smooth the weekly seasonality of low-volume channels.
_PRIOR_PER_WEEKDAY = 3


def forecast_volume(referrals: DataFrame, start: date, horizon_days: int) -> DataFrame:
    """Return forecast and actual daily referrals per channel from ``start``, using all earlier data as history.

    The forecast is a trend-adjusted weekly level multiplied by the weekday's share of weekly volume. Level and trend
    use the medians of recent and earlier weeks, so outliers such as one-off campaigns are not extrapolated.
    """
    day = F.col("day")
    week = F.col("week")
    actual_count = F.col("n_actual")
    channel_window = Window.partitionBy(CHANNEL)

    def channel_median(value: Column, condition: Column) -> Column:
        return F.median(F.when(condition, value)).over(channel_window)

    is_past = day < 0
    is_recent = is_past & (week >= -_RECENT_WEEKS)
    is_earlier = week < -_RECENT_WEEKS
    level = channel_median(F.col("week_total"), is_recent)
    level_week = channel_median(week, is_recent)
    damped_span = level_week - channel_median(week, is_earlier) + _DAMPING_WEEKS
    trend = F.zeroifnull(
        (level - channel_median(F.col("week_total"), is_earlier)) / damped_span
    )
    past_total = F.sum(F.when(is_past, actual_count))
    weekday_share = (
        past_total.over(Window.partitionBy(CHANNEL, F.pmod(day, 7)))
        + _PRIOR_PER_WEEKDAY
    ) / (past_total.over(channel_window) + 7 * _PRIOR_PER_WEEKDAY)
    return (
        _daily_counts(referrals, start, horizon_days)
        .withColumn("week", F.floor(day / 7))
        .withColumn(
            "week_total", F.sum(actual_count).over(Window.partitionBy(CHANNEL, week))
        )
        .withColumn(
            "n_forecast",
            F.greatest(level + trend * (week - level_week), F.lit(0.0)) * weekday_share,
        )
        .where(~is_past)
        .select(
            CHANNEL,
            F.date_add(F.lit(start), day).alias("forecast_day"),
            actual_count,
            "n_forecast",
        )
    )


def _daily_counts(referrals: DataFrame, start: date, horizon_days: int) -> DataFrame:
    """Count referrals per channel and ``day`` offset from ``start``, for channels with history before ``start``.

    Missing days are zero-filled from the channel's first week to the end of the horizon.
    """
    day = F.col("day")
    dated_referrals = filter_dated_rows(referrals).withColumn(
        "day", days_between(F.lit(start), CREATED)
    )
    observed_counts = F.collect_list(
        F.struct(day, F.col("count").alias("n_actual"))
    ).alias("counted")
    missing_days = F.array_except(
        F.sequence("first_day", F.lit(horizon_days - 1)), "counted.day"
    )
    zero_counts = F.transform(
        missing_days,
        lambda offset: F.struct(offset.alias("day"), F.lit(0).alias("n_actual")),
    )
    return (
        select_distinct_referrals(
            dated_referrals.where(F.col(CHANNEL).isNotNull() & (day < horizon_days)),
            CHANNEL,
            day,
        )
        .groupBy(CHANNEL, day)
        .count()
        .groupBy(CHANNEL)
        .agg(F.min(day - F.pmod(day, 7)).alias("first_day"), observed_counts)
        .where(F.col("first_day") < 0)
        .select(CHANNEL, F.inline(F.concat("counted", zero_counts)))
    )
