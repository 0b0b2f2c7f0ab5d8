"""Refresh the three sheet columns denormalized from the subscriptions and sites tables, which go stale over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchbook.functions.columns import all_of
from vouchbook.operators.normalize import select_distinct_referrals
from vouchbook.operators.skew import lookup_join
from vouchbook.operators.versions import deduplicate_by_key
from vouchbook.schema import (
    INSTALL_VALID,
    REFERRAL_ID,
    SITE_ID,
    SITE_STATE,
    STATUS,
    SUBSCRIPTION_ID,
)


def refresh_lookups(
    sheet: DataFrame, subscriptions: DataFrame, sites: DataFrame
) -> DataFrame:
    """Return deduplicated referrals with all columns and the current status, installation validity and site state.

    ``is_stale`` flags rows where a denormalized value differed. ``has_broken_link`` flags an orphaned foreign key.
    """
    lookup_columns = F.col(STATUS).alias("_status"), F.col(INSTALL_VALID).alias(
        "_install_valid"
    )
    subscription_lookup_df = subscriptions.select(
        SUBSCRIPTION_ID, *lookup_columns, F.col(SUBSCRIPTION_ID).alias("_subscription")
    )
    site_lookup_df = sites.select(SITE_ID, F.struct(SITE_STATE).alias("_site"))
    joined_df = lookup_join(
        _with_subscriptions(sheet, subscription_lookup_df), site_lookup_df, SITE_ID
    )

    subscription = F.col("_subscription")
    site = F.col("_site")
    current_values = {
        STATUS: F.col("_status"),
        INSTALL_VALID: F.col("_install_valid"),
        SITE_STATE: site[SITE_STATE],
    }
    matches_by_key = {SUBSCRIPTION_ID: subscription, SITE_ID: site}
    flags = {
        "is_stale": ~all_of(
            F.col(column).eqNullSafe(value) for column, value in current_values.items()
        ),
        "has_broken_link": ~all_of(
            F.col(foreign_key).isNull() | matched.isNotNull()
            for foreign_key, matched in matches_by_key.items()
        ),
    }
    return joined_df.withColumns(current_values | flags).drop(
        "_status", "_install_valid", "_subscription", "_site"
    )


def _with_subscriptions(
    sheet: DataFrame, subscription_lookup_df: DataFrame
) -> DataFrame:
    """Deduplicate referrals and join their subscription columns. ``_subscription`` is the matched subscription id.

    Only the id columns are joined to the subscriptions. Joining the matches back reuses the partitioning from
    deduplication, so the wide rows are shuffled once. The one record with a null referral id is looked up directly,
    because it cannot be joined back by id.
    """
    deduplicated_df = deduplicate_by_key(sheet, REFERRAL_ID)
    has_id = F.col(REFERRAL_ID).isNotNull()
    keys_df = select_distinct_referrals(sheet, SUBSCRIPTION_ID).withColumnRenamed(
        REFERRAL_ID, "_referral"
    )
    matched_df = lookup_join(
        keys_df, subscription_lookup_df, SUBSCRIPTION_ID, "inner"
    ).drop(SUBSCRIPTION_ID)
    # Use isin because a second equality would become part of the join key and trigger another shuffle.
    join_condition = (F.col(REFERRAL_ID) == F.col("_referral")) & F.col(
        SUBSCRIPTION_ID
    ).isin(F.col("_subscription"))
    joined_df = (
        deduplicated_df.where(has_id)
        .join(matched_df, join_condition, "left")
        .drop("_referral")
    )
    return joined_df.union(
        lookup_join(
            deduplicated_df.where(~has_id), subscription_lookup_df, SUBSCRIPTION_ID
        )
    )
