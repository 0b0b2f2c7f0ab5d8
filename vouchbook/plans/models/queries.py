"""Predefined queries that train and apply models on the tables in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vouchbook.plans.models import forecast, installs, segments
from vouchbook.sources.tables import read_table, read_tables

TRAINED_BEFORE = date(2023, 7, 1)


def install_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a valid installation for each referral from July 2023 onwards."""
    referrals, sites = read_tables(spark, data_dir, "referrals", "sites")
    return installs.predict_install_propensity(referrals, sites, TRAINED_BEFORE)


def install_delay_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the lead time in days for each installed referral from July 2023 onwards."""
    referrals, sites = read_tables(spark, data_dir, "referrals", "sites")
    return installs.predict_install_delay(referrals, sites, TRAINED_BEFORE)


def referral_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily referrals per channel for the first four weeks of October 2023."""
    return forecast.forecast_volume(
        read_table(spark, data_dir, "referrals"), date(2023, 10, 1), horizon_days=28
    )


def referrer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster referrers into five segments by volume, valid installation rate and recency."""
    return segments.segment_referrers(
        read_table(spark, data_dir, "referrals"), segments=5
    )
