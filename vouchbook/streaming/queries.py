"""Entry points that run each streaming job over all available data in ``data_dir`` and return its output.

Each run uses a new scratch directory under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vouchbook.schema import SHEET_COLUMNS
from vouchbook.sources.tables import read_table, stream_table
from vouchbook.streaming.counts import (
    DailyStatusCounts,
    LiveRecordCounts,
    ReferrerCounts,
)
from vouchbook.streaming.feeds import SignupFeed, ValidInstallFeed, WorkbookFeed
from vouchbook.workspace import new_scratch_path


def stream_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest uploads incrementally and return the rows of all usable workbooks."""
    job = WorkbookFeed(spark, new_scratch_path(spark, "workbook-feed"))
    job.catch_up(stream_table(spark, data_dir, "workbooks"))
    return job.store.referrals().select("workbook_id", "sheet_row", *SHEET_COLUMNS)


def stream_referrer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the referral count and latest referral time for each referrer."""
    job = ReferrerCounts(spark, new_scratch_path(spark, "referrer-counts"))
    job.catch_up(stream_table(spark, data_dir, "referrals"))
    return job.counts()


def stream_daily_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and late-arriving referral counts per creation day and subscription status."""
    job = DailyStatusCounts(spark, new_scratch_path(spark, "daily-status-counts"))
    job.catch_up(stream_table(spark, data_dir, "referrals"))
    return job.counts()


def stream_valid_install_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the referrals with a valid install, deduplicated by referral ID."""
    job = ValidInstallFeed(spark, new_scratch_path(spark, "valid-install-feed"))
    job.catch_up(stream_table(spark, data_dir, "referrals"))
    return job.installs()


def stream_counts_from_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each referrer's live and active record counts after all inserts, updates, reassignments and deletes."""
    job = LiveRecordCounts(spark, new_scratch_path(spark, "live-record-counts"))
    job.initialize(read_table(spark, data_dir, "referrals"))
    job.catch_up(stream_table(spark, data_dir, "referral_changes"))
    return job.counts()


def stream_referral_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return referrals joined to the subscriptions that the same person started within the next 30 days."""
    job = SignupFeed(spark, new_scratch_path(spark, "signup-feed"))
    job.catch_up(
        stream_table(spark, data_dir, "referrals"),
        stream_table(spark, data_dir, "subscriptions"),
    )
    return job.signups()
