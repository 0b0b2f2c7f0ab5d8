"""Predefined queries on the referral store. Each reads its input tables from a data directory.

Queries write their output to a new subdirectory of the session's shared scratch directory.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchbook.functions.dates import midnight_literal
from vouchbook.operators.skew import lookup_join
from vouchbook.plans.store import changes
from vouchbook.plans.store.deliveries import DeliveryStore
from vouchbook.plans.store.lookups import refresh_lookups
from vouchbook.schema import DATE_COLUMNS, CATEGORICAL_COLUMNS, REFERRAL_ID
from vouchbook.sources.tables import split_into_arrival_batches, read_table, read_tables
from vouchbook.workspace import materialize, new_scratch_path


def referral_store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load referrals entered before July 2023, then the rest, and return the store's monthly summary.

    The second delivery is loaded twice to simulate a retry after an interruption.
    """
    referrals = read_table(spark, data_dir, "referrals")
    is_before_cutoff = F.col("entered_at") < midnight_literal(date(2023, 7, 1))
    store = DeliveryStore(spark, new_scratch_path(spark, "deliveries"))
    store.load("until-2023-06", referrals.where(is_before_cutoff))
    store.load("from-2023-07", referrals.where(~is_before_cutoff))
    store.load("from-2023-07", referrals.where(~is_before_cutoff))
    return store.monthly_summary()


def referral_store_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load referrals in four deliveries, compact the store, and return monthly row and file counts before and after."""
    store = DeliveryStore(spark, new_scratch_path(spark, "deliveries"))
    for name, delivery in split_into_arrival_batches(
        read_table(spark, data_dir, "referrals"), REFERRAL_ID, 4
    ).items():
        store.load(name, delivery)
    return store.compact(rows_per_file=1_000_000)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load referrals, restore quarantined rows with repairable dates, and return each quarantined referral's outcome.

    The replay runs twice to simulate a retry after an interruption.
    """
    store = DeliveryStore(spark, new_scratch_path(spark, "deliveries"))
    store.load("sheet", read_table(spark, data_dir, "referrals"))
    initially_quarantined_ids = store.quarantine().select(REFERRAL_ID).distinct()
    store.replay_quarantine()
    store.replay_quarantine()

    stored = store.referrals().select(
        REFERRAL_ID, *DATE_COLUMNS, F.lit(True).alias("is_stored")
    )
    quarantined = store.quarantine().select(
        REFERRAL_ID, F.lit(False).alias("is_stored")
    )
    n_quarantined = F.count_if(~F.col("is_stored"))
    return (
        lookup_join(stored, initially_quarantined_ids, REFERRAL_ID, "left_semi")
        .unionByName(quarantined, allowMissingColumns=True)
        .groupBy(REFERRAL_ID)
        .agg(
            F.when(n_quarantined > 0, "quarantined")
            .otherwise("restored")
            .alias("outcome"),
            F.count_if("is_stored").alias("n_stored"),
            n_quarantined.alias("n_quarantined"),
            *(F.max(column).alias(column) for column in DATE_COLUMNS),
        )
    )


def referral_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load referrals, merge the change feed batch by batch, and return the current records."""
    referrals, change_feed = read_tables(
        spark, data_dir, "referrals", "referral_changes"
    )
    store = changes.RecordStore(spark, new_scratch_path(spark, "records"))
    store.initialize(referrals)
    for batch in split_into_arrival_batches(change_feed, "change_id").values():
        store.merge(batch)
    return store.referrals()


def referral_lookup_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the denormalized lookup columns, write the result, and return those columns with their flags."""
    refreshed = refresh_lookups(
        *read_tables(spark, data_dir, "referrals", "subscriptions", "sites")
    )
    written = materialize(refreshed, new_scratch_path(spark, "refreshed-sheet"))
    return written.select(
        REFERRAL_ID, *CATEGORICAL_COLUMNS, "is_stale", "has_broken_link"
    )


def referral_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each referral's subscription status history with validity intervals."""
    return changes.build_status_history(
        *read_tables(spark, data_dir, "referrals", "referral_changes")
    )


def ranking_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 referrers by active referrals at the start of each month from January to April 2024."""
    referrals, change_feed = read_tables(
        spark, data_dir, "referrals", "referral_changes"
    )
    return changes.ranking_as_of(
        referrals,
        change_feed,
        [date(2024, month, 1) for month in (1, 2, 3, 4)],
        places=100,
    )
