"""Streaming count aggregations. Each micro-batch appends its updated counts, and reads return the latest per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from vouchbook.functions.dates import to_calendar_date, day_interval
from vouchbook.operators.normalize import (
    filter_dated_rows,
    get_malformed_rows,
    normalize,
)
from vouchbook.operators.versions import get_latest_versions, get_newer_versions
from vouchbook.plans.store.changes import (
    CHANGE_COLUMNS,
    VERSION_COLUMNS,
    to_initial_changes,
)
from vouchbook.schema import ACTIVE, COUNT, CREATED, REFERRAL_ID, REFERRER, STATUS
from vouchbook.sources.batches import (
    BATCH,
    BUCKET,
    Batch,
    Table,
    id_range_partition_expr,
)
from vouchbook.sources.compaction import ROWS_PER_FILE, compact
from vouchbook.streaming.job import StreamingJob
from vouchbook.workspace import materialize

# A referral is late if it is entered more than this many days (24-hour periods) after its creation.
LATE_AFTER_DAYS = 2

_COUNTS_TABLE = Table("counts")
# Each micro-batch also reads these two tables, pruning to the partitions it affects.
_RECORDS_TABLE = Table("records", id_range_partition_expr(REFERRAL_ID))
_LIVE_COUNTS_TABLE = Table("counts", f"pmod(xxhash64({REFERRER}), 16)")
_DAILY_STATUS_KEYS = ["created_day", STATUS]


class ReferrerCounts(StreamingJob):
    """Maintains each referrer's count of dated rows and latest creation time from a stream of sheet rows."""

    def counts(self) -> DataFrame:
        """Return the counts as of the latest micro-batch."""
        return _get_latest_records(
            self._tables.read(_COUNTS_TABLE, with_batch=True), REFERRER
        )

    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> None:
        compact(
            self._tables,
            current={_COUNTS_TABLE: self.counts},
            rows_per_file=rows_per_file,
        )

    def quarantine(self) -> DataFrame:
        """The rows that were not counted because of a malformed date, with the reason."""
        return self._from_files("quarantine")

    def _writers(self, sheet_df: DataFrame) -> dict[str, DataStreamWriter]:
        counts_df = (
            normalize(sheet_df)
            .dropna(subset=[CREATED, REFERRER])
            .groupBy(REFERRER)
            .agg(F.count("*").alias(COUNT), F.max(CREATED).alias("last_created"))
        )
        counts_writer = self._to_tables(
            counts_df, lambda updates_df, batch: batch.write(_COUNTS_TABLE, updates_df)
        )
        return {
            "counts": counts_writer.outputMode("update"),
            "quarantine": self._to_files(get_malformed_rows(sheet_df), "quarantine"),
        }


class DailyStatusCounts(StreamingJob):
    """Counts total and late sheet rows per creation day and status. Late rows update their original creation day."""

    def counts(self) -> DataFrame:
        """Return the counts as of the latest micro-batch."""
        return _get_latest_records(
            self._tables.read(_COUNTS_TABLE, with_batch=True), _DAILY_STATUS_KEYS
        )

    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> None:
        compact(
            self._tables,
            current={_COUNTS_TABLE: self.counts},
            rows_per_file=rows_per_file,
        )

    def _writers(self, sheet_df: DataFrame) -> dict[str, DataStreamWriter]:
        is_late = F.col("entered_at") > F.col(CREATED) + day_interval(LATE_AFTER_DAYS)
        counts_df = (
            filter_dated_rows(sheet_df)
            .withColumn("created_day", to_calendar_date(CREATED))
            .groupBy(*_DAILY_STATUS_KEYS)
            .agg(F.count("*").alias("n_rows"), F.count_if(is_late).alias("n_late"))
        )
        counts_writer = self._to_tables(
            counts_df, lambda updates_df, batch: batch.write(_COUNTS_TABLE, updates_df)
        )
        return {"counts": counts_writer.outputMode("update")}


class LiveRecordCounts(StreamingJob):
    """Maintains each referrer's live and active record counts from an initial sheet snapshot and a change stream.

    The job stores each record's current referrer. A newer version retracts the record's previous contribution and
    adds the new one. Records and counts are committed in the same batch.
    """

    def initialize(self, sheet_df: DataFrame) -> None:
        """Bootstrap the tables with one record per referral in the sheet, unless they are already initialized."""
        if not self._tables.has_table(_RECORDS_TABLE):
            with self._tables.new_batch("initial") as batch:
                records_df = batch.write(
                    _RECORDS_TABLE,
                    _select_record_columns(to_initial_changes(sheet_df)).distinct(),
                )
                batch.write(
                    _LIVE_COUNTS_TABLE,
                    _sum_counts_by_referrer(_compute_count_deltas(records_df, +1)),
                )

    def counts(self) -> DataFrame:
        """Return the counts for referrers with live records as of the latest micro-batch."""
        return _get_latest_records(
            self._tables.read(_LIVE_COUNTS_TABLE, with_batch=True), REFERRER
        ).where(F.col(COUNT) > 0)

    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> None:
        def read_current_records() -> DataFrame:
            return get_latest_versions(
                self._tables.read(_RECORDS_TABLE), REFERRAL_ID, VERSION_COLUMNS
            )

        compact(
            self._tables,
            current={
                _RECORDS_TABLE: read_current_records,
                _LIVE_COUNTS_TABLE: self.counts,
            },
            rows_per_file=rows_per_file,
        )

    def _writers(self, changes_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "counts": self._to_tables(_select_record_columns(changes_df), self._apply)
        }

    def _apply(self, changes_df: DataFrame, batch: Batch) -> None:
        existing_df = materialize(
            self._stored_for(_RECORDS_TABLE, changes_df, REFERRAL_ID)
        )
        upserted_df = batch.write(
            _RECORDS_TABLE,
            get_newer_versions(changes_df, existing_df, REFERRAL_ID, VERSION_COLUMNS),
        )
        superseded_df = existing_df.join(upserted_df, REFERRAL_ID, "left_semi")
        deltas_df = _compute_count_deltas(upserted_df, +1).union(
            _compute_count_deltas(superseded_df, -1)
        )
        previous_counts_df = self._stored_for(_LIVE_COUNTS_TABLE, deltas_df, REFERRER)
        batch.write(
            _LIVE_COUNTS_TABLE,
            _sum_counts_by_referrer(previous_counts_df.unionByName(deltas_df)),
        )

    def _stored_for(self, table: Table, df: DataFrame, key: str) -> DataFrame:
        pruned_df = self._tables.read(table, with_batch=True).where(table.is_near(df))
        return _get_latest_records(
            pruned_df.join(df.select(key).distinct(), key, "left_semi"), key
        )


def _get_latest_records(df: DataFrame, key: str | list[str]) -> DataFrame:
    return get_latest_versions(df, key, [BATCH]).drop(BATCH, BUCKET)


def _select_record_columns(changes_df: DataFrame) -> DataFrame:
    return changes_df.select(
        *CHANGE_COLUMNS, REFERRER, F.col(STATUS).eqNullSafe(ACTIVE).alias("is_active")
    )


def _compute_count_deltas(records_df: DataFrame, sign: int) -> DataFrame:
    live_df = records_df.where(~F.col("is_deleted") & F.col(REFERRER).isNotNull())
    return live_df.select(
        REFERRER,
        F.lit(sign).alias(COUNT),
        (F.col("is_active").cast("int") * sign).alias("n_active"),
    )


def _sum_counts_by_referrer(df: DataFrame) -> DataFrame:
    return df.groupBy(REFERRER).agg(
        F.sum(COUNT).alias(COUNT), F.sum("n_active").alias("n_active")
    )
