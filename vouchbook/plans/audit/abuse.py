"""Detect patterns that suggest abuse of the referral programme."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vouchbook.functions.dates import truncate_to_day, midnight_literal, seconds_between
from vouchbook.functions.identifiers import usable_phone
from vouchbook.operators.normalize import filter_dated_rows, select_distinct_referrals
from vouchbook.operators.people import (
    PERSON,
    find_hot_person_keys,
    key_referrals_by_person,
    key_subscriptions_by_person,
)
from vouchbook.operators.similarity import find_overlapping_sets
from vouchbook.operators.skew import lookup_join
from vouchbook.operators.timelines import Timelines, max_before
from vouchbook.schema import CODE, CREATED, PHONE, REFERRAL_ID
from vouchbook.workspace import materialize


def ineligible_referrals(referrals: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return self-referrals (``is_self``) and referrals of existing subscribers (``was_customer``), matched by phone."""
    subscriber_codes = (
        key_subscriptions_by_person(subscriptions).select(PERSON, CODE).distinct()
    )
    self_referrals = lookup_join(
        key_referrals_by_person(referrals),
        subscriber_codes,
        [PERSON, CODE],
        "left_semi",
    )
    flagged = self_referrals.select(
        REFERRAL_ID, CODE, F.lit(True).alias("of_self")
    ).union(
        _find_existing_customer_referrals(referrals, subscriptions).select(
            REFERRAL_ID, CODE, F.lit(False)
        )
    )
    return flagged.groupBy(REFERRAL_ID, CODE).agg(
        F.bool_or("of_self").alias("is_self"),
        F.bool_or(~F.col("of_self")).alias("was_customer"),
    )


def detect_bursts(
    referrals: DataFrame, max_gap_seconds: int, min_referrals: int
) -> DataFrame:
    """Sessionize each code's referrals and return the sessions with at least ``min_referrals`` referrals.

    Midnight timestamps indicate an unknown time and are excluded. Referrals are grouped into time buckets of
    ``max_gap_seconds``, so those in one bucket always share a session. The window functions then run over buckets,
    which bounds the partition size by the time range, even for hot keys.
    """
    created = F.col(CREATED)
    time_bucket = F.floor(
        seconds_between(midnight_literal(date.min), created) / max_gap_seconds
    ).alias("cell")
    timestamped = filter_dated_rows(referrals).where(
        F.col(CODE).isNotNull() & (created != truncate_to_day(created))
    )
    bucketed = select_distinct_referrals(
        timestamped,
        CODE,
        CREATED,
        time_bucket,
        usable_phone(F.col(PHONE)).alias(PERSON),
    )
    # The join below implies this filter. Applying it to both branches lets them reuse one scan and shuffle.
    bucketed = bucketed.where(F.col("cell").isNotNull())

    code_window = Window.partitionBy(CODE).orderBy("cell")
    session_window = Window.partitionBy(CODE, "run")
    gap = F.col("first") - F.lag("last").over(code_window)
    burst_buckets = (
        bucketed.groupBy(CODE, "cell")
        .agg(
            F.min(CREATED).alias("first"),
            F.max(CREATED).alias("last"),
            F.count("*").alias("size"),
        )
        .withColumn(
            "follows_pause", gap > F.make_dt_interval(secs=F.lit(max_gap_seconds))
        )
        .withColumn("run", F.count_if("follows_pause").over(code_window))
        .withColumn("size", F.sum("size").over(session_window))
        .where(F.col("size") >= min_referrals)
        .select(CODE, "cell", "run")
    )
    return (
        lookup_join(bucketed, burst_buckets, [CODE, "cell"], "inner")
        .groupBy(CODE, "run")
        .agg(
            F.min(CREATED).alias("burst_start"),
            F.max(CREATED).alias("burst_end"),
            F.count("*").alias("n_referrals"),
            F.count_distinct(PERSON).alias("n_phones"),
        )
        .drop("run")
    )


def find_overlapping_referrers(referrals: DataFrame) -> DataFrame:
    """Return pairs of codes that referred two or more of the same people, with their Jaccard similarity."""
    code_people = materialize(
        key_referrals_by_person(referrals)
        .where(F.col(CODE).isNotNull())
        .select(CODE, PERSON)
        .distinct()
    )
    set_sizes = code_people.groupBy(CODE).count()
    pairs = find_overlapping_sets(code_people, CODE, PERSON).toDF(
        "code_a", "code_b", "n_shared"
    )
    pairs = lookup_join(pairs, set_sizes.toDF("code_a", "n_a"), "code_a", "inner")
    pairs = lookup_join(pairs, set_sizes.toDF("code_b", "n_b"), "code_b", "inner")
    return pairs.withColumn(
        "jaccard", F.col("n_shared") / (F.col("n_a") + F.col("n_b") - F.col("n_shared"))
    )


def _find_existing_customer_referrals(
    referrals: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Return referrals of people with an earlier subscription that was still active at referral time."""
    started = F.col("started_at")
    cancelled = F.col("cancelled_at")
    subscription_end = F.struct(cancelled.isNull().alias("never"), cancelled).alias(
        "end"
    )
    referral_events = key_referrals_by_person(filter_dated_rows(referrals)).select(
        PERSON, F.col(CREATED).alias("at"), REFERRAL_ID, CODE
    )
    subscription_events = key_subscriptions_by_person(
        subscriptions.where(started.isNotNull())
    ).select(PERSON, started.alias("at"), subscription_end)
    events = referral_events.unionByName(subscription_events, allowMissingColumns=True)
    hot_keys = find_hot_person_keys(referrals, subscriptions)
    estimated_rows = referrals.count() + subscriptions.count()
    is_active = F.col("last_end.never") | (F.col("last_end.cancelled_at") > F.col("at"))
    # Referrals have a null end, so they sort before subscriptions that start at the same timestamp.
    return (
        Timelines.of(
            events, PERSON, ["at", "end", REFERRAL_ID], hot_keys, estimated_rows
        )
        .look(last_end=max_before(F.col("end")))
        .where(F.col(REFERRAL_ID).isNotNull() & is_active)
        .events()
    )
