"""Approximate metrics with bounded error, using fixed-size sketches to avoid shuffling every value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchbook.functions.dates import (
    to_calendar_date,
    truncate_to_month,
    seconds_between,
)
from vouchbook.functions.identifiers import usable_phone
from vouchbook.operators.calendar import trailing_days_window
from vouchbook.operators.normalize import filter_dated_rows, select_distinct_referrals
from vouchbook.operators.skew import lookup_join
from vouchbook.schema import CREATED, PHONE, REFERRER, SUBSCRIPTION_ID

# 2^14 HyperLogLog registers have a standard error of 0.8%.
_HLL_REGISTER_BITS = 14
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# Number of per-partition sketches merged by one task before the final merge.
_SKETCHES_PER_MERGE = 256


def estimate_rolling_reach(sheet_df: DataFrame, window_days: int) -> DataFrame:
    """Return trailing-window row counts and approximate distinct phones and referrers for each day with referrals."""
    daily_df = (
        filter_dated_rows(sheet_df)
        .groupBy(to_calendar_date(CREATED).alias("end_day"))
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(usable_phone(F.col(PHONE)), _HLL_REGISTER_BITS).alias(
                "phones"
            ),
            # Add a prefix because the sketch ignores empty strings, which count as referrer names here.
            F.hll_sketch_agg(F.concat(F.lit("#"), REFERRER), _HLL_REGISTER_BITS).alias(
                "referrers"
            ),
        )
    )
    rolling_window = trailing_days_window("end_day", window_days)
    return daily_df.select(
        "end_day",
        F.sum("rows").over(rolling_window).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("phones").over(rolling_window)).alias(
            "approx_phones"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("referrers").over(rolling_window)).alias(
            "approx_referrers"
        ),
    )


def estimate_top_referrers(sheet_df: DataFrame, one_in: int) -> DataFrame:
    """Estimate counts for heavy hitters: referrers with at least 1 / ``one_in`` of the N rows that have a referrer.

    A frequent-items sketch never underestimates, and one that tracks M names overestimates by less than 3N/M. With
    M = 10 * ``one_in``, that is under a third of the threshold, so no name far below the threshold is reported.
    """
    max_items_tracked = F.lit(10 * one_in)
    partial_sketches_df = (
        sheet_df.where(F.col(REFERRER).isNotNull())
        .groupBy(F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE))
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col(REFERRER), max_items_tracked
            ).alias("sketch"),
            F.count("*").alias("rows"),
        )
    )
    # Combining zero sketches fails. Grouping by a constant, unlike a global aggregate, skips empty partitions.
    merged_df = partial_sketches_df.groupBy(F.lit(True)).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
        F.sum("rows").alias("n_total"),
    )
    return (
        merged_df.select(
            F.inline(
                F.call_function(
                    "approx_top_k_estimate", F.col("sketch"), F.lit(2 * one_in)
                )
            ),
            "n_total",
        )
        .where(F.col("count") * one_in >= F.col("n_total"))
        .toDF(REFERRER, "approx_cuenta", "n_total")
    )


def estimate_signup_delay_percentiles(
    sheet_df: DataFrame,
    subscriptions_df: DataFrame,
    percentiles: tuple[int, ...] = (50, 90, 99),
) -> DataFrame:
    """Estimate percentiles of the delay in seconds from referral to subscription start, per creation month."""
    subscribed_df = filter_dated_rows(sheet_df).where(
        F.col(SUBSCRIPTION_ID).isNotNull()
    )
    referrals_df = select_distinct_referrals(subscribed_df, CREATED, SUBSCRIPTION_ID)
    created_at = F.col(CREATED)
    started_at = F.col("started_at")
    quantiles = F.percentile_approx(
        seconds_between(created_at, started_at),
        [percentile / 100 for percentile in percentiles],
        _QUANTILE_ACCURACY,
    )
    return (
        lookup_join(
            referrals_df,
            subscriptions_df.select(SUBSCRIPTION_ID, started_at),
            SUBSCRIPTION_ID,
            "inner",
        )
        .where(started_at >= created_at)
        .groupBy(truncate_to_month(created_at).alias("created_month"))
        .agg(
            F.count("*").alias("n_referrals"),
            *(
                quantiles[index].alias(f"p{percentile}_seconds")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )
