"""Storage for the normalized sheet, partitioned by creation month so that reports read only the months they cover."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchbook.functions.columns import unique_column_name
from vouchbook.operators.filters import MONTH_SOURCE_KEY
from vouchbook.operators.normalize import (
    QUARANTINE_REASON,
    prepare_quarantine_rows,
    get_malformed_rows,
    normalize,
    repair_dates,
    with_quarantine_record,
)
from vouchbook.schema import CREATED, INSTALLED, REFERRAL_ID, normalize_sheet_columns
from vouchbook.sources.batches import BatchFolder, Table
from vouchbook.sources.compaction import (
    ROWS_PER_FILE,
    Queries,
    compact,
    get_partition_file_stats,
)

MONTH = "created_month"
REFERRALS = Table(
    "referrals", partition_by=f"trunc(date({CREATED}), 'month')", partition_column=MONTH
)
QUARANTINE = Table("quarantine")


def read_stored_referrals(folder: BatchFolder) -> DataFrame:
    """Read a folder's referrals, tagging ``created_month`` with metadata that lets date filters prune partitions."""
    return folder.read(REFERRALS).withMetadata(MONTH, {MONTH_SOURCE_KEY: CREATED})


def compact_referrals(
    folder: BatchFolder, rows_per_file: int, extra_tables: Queries | None = None
) -> DataFrame:
    """Compact referrals and quarantine without changing rows; return monthly row and file counts before and after."""
    referrals = folder.read(REFERRALS)
    file_stats = get_partition_file_stats(referrals, MONTH).toArrow()
    row_counts = {REFERRALS: file_stats.select([MONTH, "n_rows"])}
    compact(
        folder,
        REFERRALS,
        QUARANTINE,
        current=extra_tables,
        counted=row_counts,
        rows_per_file=rows_per_file,
    )
    before_df = referrals.sparkSession.createDataFrame(file_stats).toDF(
        "_month", "n_rows_before", "n_files_before", "_largest"
    )
    after_df = get_partition_file_stats(folder.read(REFERRALS), MONTH).toDF(
        MONTH, "n_rows_after", "n_files_after", "max_file_rows"
    )
    stat_columns = (
        "n_rows_before",
        "n_rows_after",
        "n_files_before",
        "n_files_after",
        "max_file_rows",
    )
    monthly_stats_df = after_df.join(
        before_df, F.col(MONTH).eqNullSafe(F.col("_month")), "full"
    )
    return monthly_stats_df.select(
        F.coalesce(MONTH, "_month").alias(MONTH), *stat_columns
    ).fillna(0)


class DeliveryStore:
    """Ingests sheet deliveries, writing every row to either the referrals table or the quarantine."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = BatchFolder(spark, path)

    def load(self, delivery_name: str, df: DataFrame) -> None:
        """Load a delivery unless its name is already loaded. Late-arriving rows go to their creation month."""
        sheet = normalize_sheet_columns(df)
        batch_name = f"delivery-{delivery_name}"
        if batch_name in self._folder.batch_names():
            return
        quarantine_column = unique_column_name(sheet, "malformed")
        with self._folder.new_batch(batch_name) as batch:
            malformed_df = batch.write_or_set_aside(
                REFERRALS,
                normalize(with_quarantine_record(sheet, quarantine_column)),
                quarantine_column,
            )
            batch.write(QUARANTINE, prepare_quarantine_rows(malformed_df))

    def replay_quarantine(self) -> None:
        """Load the quarantined rows whose dates parse in an alternative format, leaving the rest unchanged.

        Rows move from the quarantine to the table in a single batch, so a replay is safe to interrupt or retry.
        """
        quarantine_df = self.quarantine()
        repaired_df = normalize(repair_dates(quarantine_df.drop(QUARANTINE_REASON)))
        if repaired_df.isEmpty():
            return
        still_malformed_df = get_malformed_rows(
            repair_dates(quarantine_df.withColumn("_as_held", F.struct("*")))
        ).select("_as_held.*")
        with self._folder.new_batch("replay") as batch:
            batch.write(REFERRALS, repaired_df)
            batch.replace(QUARANTINE, still_malformed_df)

    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
        """Compact each month into as few files as possible, preserving the load history. See ``compact_referrals``."""
        return compact_referrals(self._folder, rows_per_file)

    def referrals(self) -> DataFrame:
        """Return all stored rows with their ``created_month``, which is null for rows without a creation date."""
        return read_stored_referrals(self._folder)

    def quarantine(self) -> DataFrame:
        """The rows with a malformed date, with the reason."""
        return self._folder.read(QUARANTINE)

    def monthly_summary(self) -> DataFrame:
        """Summarize the stored referrals by creation month."""
        return (
            self.referrals()
            .groupBy(MONTH)
            .agg(
                F.count("*").alias("n_rows"),
                F.count_distinct(REFERRAL_ID).alias("n_referrals"),
                F.count(INSTALLED).alias("n_installed"),
                F.min(CREATED).alias("first_created"),
                F.max(CREATED).alias("last_created"),
            )
        )
