"""Standard analytics queries for the referral programme, run against the tables in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vouchbook.plans.analytics import estimates, installs, outcomes, trends
from vouchbook.sources.tables import read_table, read_tables


def monthly_top_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 referrers per month and their share of that month's referrals."""
    return trends.rank_monthly_referrers(
        read_table(spark, data_dir, "referrals"), places=10
    )


def referrer_period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each referrer's count and rank between Q3 and Q4 2023."""
    q3 = (date(2023, 7, 1), date(2023, 9, 30))
    q4 = (date(2023, 10, 1), date(2023, 12, 31))
    return trends.compare_periods(read_table(spark, data_dir, "referrals"), q3, q4)


def daily_referral_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily referral and first-time referrer counts, with rolling 7-day and cumulative referral totals."""
    return trends.compute_daily_trend(read_table(spark, data_dir, "referrals"))


def install_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics on the days from referral to installation, by site state and channel."""
    return installs.compute_lead_time_stats(read_table(spark, data_dir, "referrals"))


def install_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each month's referrals installed within 7, 14, 30, 60 and 90 days."""
    return installs.compute_cohort_install_rates(
        read_table(spark, data_dir, "referrals"), horizons=(7, 14, 30, 60, 90)
    )


def install_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily backlog of subscribers awaiting installation. Waits longer than 30 days are overdue."""
    return installs.compute_daily_backlog(
        read_table(spark, data_dir, "referrals"), overdue_after_days=30
    )


def referrer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outcome metrics for each referral code."""
    return outcomes.build_scorecard(read_table(spark, data_dir, "referrals"))


def site_referral_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return referral metrics per site, per city and overall, relative to the number of homes served."""
    return outcomes.build_site_rollup(
        *read_tables(spark, data_dir, "referrals", "sites")
    )


def referred_customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 30-, 90-, 180- and 365-day retention for referred and non-referred subscriptions, as of 2024-01-01."""
    subscriptions_df, sheet_df = read_tables(
        spark, data_dir, "subscriptions", "referrals"
    )
    return outcomes.compute_retention(
        subscriptions_df,
        sheet_df,
        horizons=(30, 90, 180, 365),
        cut_off=date(2024, 1, 1),
    )


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct referred people and referrers over a trailing 30-day window."""
    return estimates.estimate_rolling_reach(
        read_table(spark, data_dir, "referrals"), window_days=30
    )


def approx_top_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate counts for referrers that account for at least 1 in 2,000 rows."""
    return estimates.estimate_top_referrers(
        read_table(spark, data_dir, "referrals"), one_in=2_000
    )


def approx_signup_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 delay from referral to subscription, per month."""
    return estimates.estimate_signup_delay_percentiles(
        *read_tables(spark, data_dir, "referrals", "subscriptions")
    )
