"""Referral attribution and deduplication. Referred people are identified by their usable phone number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchbook.functions.columns import explode_rows, sum_or_zero
from vouchbook.functions.dates import day_interval
from vouchbook.functions.identifiers import usable_phone
from vouchbook.operators.normalize import filter_dated_rows, select_distinct_referrals
from vouchbook.operators.people import (
    PERSON,
    find_hot_person_keys,
    key_referrals_by_person,
    key_subscriptions_by_person,
)
from vouchbook.operators.timelines import Timelines, max_before, sum_before
from vouchbook.operators.versions import deduplicate_by_key
from vouchbook.schema import (
    CODE,
    CREATED,
    PHONE,
    REFERRAL_ID,
    REFERRER,
    SUBSCRIPTION_ID,
)

# Tie-break order for events with the same timestamp. Makes both bounds of the attribution window inclusive.
_WINDOW_OPENS, _REFERRED, _SUBSCRIBED = range(3)


def get_first_referrals(referrals: DataFrame) -> DataFrame:
    """Return each person's earliest dated referral, with their counts of referrals and distinct referrer codes."""
    detail_columns = (CREATED, "nombre_referido", REFERRER, CODE)
    per_code = (
        select_distinct_referrals(
            key_referrals_by_person(filter_dated_rows(referrals)),
            PERSON,
            *detail_columns,
        )
        .groupBy(PERSON, CODE)
        .agg(
            F.min(F.struct(CREATED, REFERRAL_ID, *detail_columns[1:])).alias("first"),
            F.count("*").alias("n_referrals"),
        )
    )
    per_person = per_code.groupBy(PERSON).agg(
        F.min("first").alias("first"),
        F.sum("n_referrals").alias("n_referrals"),
        F.count(CODE).alias("n_codes"),
    )
    first_referral_columns = (
        f"first.{column}" for column in (REFERRAL_ID, *detail_columns)
    )
    return per_person.select(
        F.col(PERSON).cast("string").alias(PHONE),
        *first_referral_columns,
        "n_referrals",
        "n_codes",
    )


def duplicate_groups(referrals: DataFrame) -> DataFrame:
    """Return one row per code and referred person, with the lowest ``referral_id`` and the record and row counts.

    Referrals without a code or a usable phone are grouped only with rows that have the same ``referral_id``.
    """
    records = referrals.groupBy(
        REFERRAL_ID, CODE, usable_phone(F.col(PHONE)).alias(PERSON)
    ).count()
    fallback_key = F.when(
        F.col(CODE).isNull() | F.col(PERSON).isNull(), F.col(REFERRAL_ID)
    )
    return (
        records.groupBy(CODE, PERSON, fallback_key)
        .agg(
            F.min(REFERRAL_ID).alias(REFERRAL_ID),
            F.count("*").alias("n_records"),
            F.sum("count").alias("n_rows"),
        )
        .select(REFERRAL_ID, CODE, "n_records", "n_rows")
    )


def get_surviving_records(
    referrals: DataFrame, duplicate_groups: DataFrame
) -> DataFrame:
    """Return the full surviving record for each group from ``duplicate_groups``."""
    return (
        deduplicate_by_key(referrals, REFERRAL_ID)
        .join(duplicate_groups.select(REFERRAL_ID), REFERRAL_ID)
        .select(*referrals.columns)
    )


def attribute_subscriptions(
    subscriptions: DataFrame, referrals: DataFrame, window_days: int
) -> DataFrame:
    """Attribute each subscription to the subscriber's latest referral in the ``window_days`` before it started.

    ``n_candidates`` counts the referrals in that window, and ``is_linked`` indicates whether the attributed referral
    references this subscription. To avoid a range join, both tables are unioned into one timeline per person. The
    candidate count is the running referral count at the subscription start minus that at the window start.
    """
    started = F.col("started_at")
    event_type = F.col("step")
    referral_struct = F.struct(
        CREATED, REFERRAL_ID, CODE, F.col(SUBSCRIPTION_ID).alias("link")
    )
    referral_events = key_referrals_by_person(filter_dated_rows(referrals)).select(
        PERSON,
        F.col(CREATED).alias("at"),
        F.lit(_REFERRED).alias("step"),
        referral_struct.alias("referral"),
    )
    window_bounds = explode_rows(
        [
            {"at": started - day_interval(window_days), "step": _WINDOW_OPENS},
            {"at": started, "step": _SUBSCRIBED},
        ]
    )
    boundary_events = (
        key_subscriptions_by_person(subscriptions)
        .where(started.isNotNull())
        .select(PERSON, window_bounds, SUBSCRIPTION_ID)
    )
    events = referral_events.unionByName(boundary_events, allowMissingColumns=True)
    hot_keys = find_hot_person_keys(referrals, subscriptions)
    estimated_rows = referrals.count() + 2 * subscriptions.count()
    boundary_stats = (
        Timelines.of(
            events,
            PERSON,
            ["at", "step", SUBSCRIPTION_ID, "referral"],
            hot_keys,
            estimated_rows,
        )
        .look(
            so_far=sum_before((event_type == _REFERRED).cast("int")),
            latest=max_before(F.col("referral")),
        )
        .where(event_type != _REFERRED)
        .events()
    )

    n_candidates = sum_or_zero(
        F.when(event_type == _SUBSCRIBED, F.col("so_far")).otherwise(-F.col("so_far"))
    )
    attributed = F.when(n_candidates > 0, F.max("latest"))
    return (
        boundary_stats.unionByName(
            subscriptions.select(SUBSCRIPTION_ID), allowMissingColumns=True
        )
        .groupBy(SUBSCRIPTION_ID)
        .agg(
            attributed[REFERRAL_ID].alias(REFERRAL_ID),
            attributed[CODE].alias(CODE),
            n_candidates.alias("n_candidates"),
            F.when(
                n_candidates > 0, attributed["link"].eqNullSafe(F.col(SUBSCRIPTION_ID))
            ).alias("is_linked"),
        )
    )
