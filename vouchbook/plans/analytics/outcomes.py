"""Referral outcome metrics: referrer scorecards, site rollups and customer retention."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchbook.functions.columns import most_frequent, explode_rows, sum_or_zero
from vouchbook.functions.dates import day_interval, midnight_literal
from vouchbook.operators.normalize import select_distinct_referrals, to_timestamp_column
from vouchbook.operators.skew import lookup_join
from vouchbook.schema import (
    ACTIVE,
    CANCELLED,
    CODE,
    CREATED,
    INSTALL_VALID,
    REFERRER,
    SITE_ID,
    STATUS,
    SUBSCRIPTION_ID,
    VALID,
)


def build_scorecard(sheet_df: DataFrame) -> DataFrame:
    """Count subscribed, validly installed, active and cancelled referrals per code, with its most frequent referrer."""
    outcome_conditions = {
        "n_subscribed": F.col(SUBSCRIPTION_ID).isNotNull(),
        "n_valid": F.col(INSTALL_VALID) == VALID,
        "n_active": F.col(STATUS) == ACTIVE,
        "n_cancelled": F.col(STATUS) == CANCELLED,
    }
    referrals_df = select_distinct_referrals(
        sheet_df.where(F.col(CODE).isNotNull()),
        CODE,
        REFERRER,
        to_timestamp_column(sheet_df, CREATED).alias(CREATED),
        *(condition.alias(name) for name, condition in outcome_conditions.items()),
    )
    referrer_counts_df = referrals_df.groupBy(CODE, REFERRER).agg(
        F.count("*").alias("n_referrals"),
        *(F.count_if(name).alias(name) for name in outcome_conditions),
        F.max(CREATED).alias("last_created"),
    )
    return referrer_counts_df.groupBy(CODE).agg(
        most_frequent(REFERRER, "n_referrals").alias(REFERRER),
        *(F.sum(name).alias(name) for name in ("n_referrals", *outcome_conditions)),
        (F.sum("n_valid") / F.sum("n_referrals")).alias("valid_share"),
        F.max("last_created").alias("last_created"),
    )


def build_site_rollup(sheet_df: DataFrame, sites_df: DataFrame) -> DataFrame:
    """Roll up referrals, referrers and valid installations (count and per home) by site, city and grand total.

    Referrals with an unknown site are excluded.
    """
    site_code_counts_df = (
        select_distinct_referrals(
            sheet_df, SITE_ID, CODE, (F.col(INSTALL_VALID) == VALID).alias("is_valid")
        )
        .groupBy(SITE_ID, CODE)
        .agg(F.count("*").alias("n_referrals"), F.count_if("is_valid").alias("n_valid"))
    )
    # Union sites as separate rows so homes are counted once and sites without referrals are retained.
    facts_df = lookup_join(
        site_code_counts_df, sites_df.select(SITE_ID, "city"), SITE_ID, "inner"
    ).unionByName(sites_df.select(SITE_ID, "city", "homes"), allowMissingColumns=True)
    rollup_levels = explode_rows(
        [
            {"area_level": "site", "city": F.col("city"), SITE_ID: F.col(SITE_ID)},
            {"area_level": "city", "city": F.col("city"), SITE_ID: None},
            {"area_level": "total", "city": None, SITE_ID: None},
        ]
    )
    total_placeholder_df = sheet_df.sparkSession.range(0, 1, numPartitions=1).select(
        F.lit("total").alias("area_level")
    )
    return (
        facts_df.select(rollup_levels, CODE, "n_referrals", "n_valid", "homes")
        .unionByName(total_placeholder_df, allowMissingColumns=True)
        .groupBy("area_level", "city", SITE_ID)
        .agg(
            sum_or_zero("n_referrals").alias("n_referrals"),
            F.count_distinct(CODE).alias("n_referrers"),
            sum_or_zero("n_valid").alias("n_valid"),
            F.sum("homes").alias("homes"),
        )
        .withColumn(
            "valid_per_home",
            F.when(F.col("homes") > 0, F.col("n_valid") / F.col("homes")),
        )
    )


def compute_retention(
    subscriptions_df: DataFrame,
    sheet_df: DataFrame,
    horizons: Sequence[int],
    cut_off: date,
) -> DataFrame:
    """Compute the retention rate at each horizon (in days) for referred and non-referred subscriptions.

    A subscription counts towards a horizon only if it had reached that age by 00:00 on the data's ``cut_off`` date.
    """
    started_at = F.col("started_at")
    cancelled_at = F.col("cancelled_at")
    valid_df = subscriptions_df.where(
        started_at.isNotNull() & (cancelled_at.isNull() | (cancelled_at >= started_at))
    )
    referred_df = sheet_df.select(
        SUBSCRIPTION_ID, F.lit(True).alias("found")
    ).distinct()

    def build_metrics(is_referred: bool, horizon: int) -> dict:
        horizon_end = started_at + day_interval(horizon)
        is_observed = (F.col("found").isNotNull() == is_referred) & (
            horizon_end <= midnight_literal(cut_off)
        )
        return {
            "is_referred": is_referred,
            "after_days": horizon,
            "n_observed": F.count_if(is_observed),
            "n_retained": F.count_if(
                is_observed & (cancelled_at.isNull() | (cancelled_at > horizon_end))
            ),
        }

    return (
        valid_df.join(referred_df, SUBSCRIPTION_ID, "left")
        .select(
            explode_rows(
                build_metrics(is_referred, horizon)
                for is_referred in (True, False)
                for horizon in horizons
            )
        )
        .withColumn("retained_share", F.try_divide("n_retained", "n_observed"))
    )
