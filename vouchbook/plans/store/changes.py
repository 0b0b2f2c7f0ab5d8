"""Current and historical views of the sheet, built from its change data capture (CDC) feed.

A change has a ``change_id``, a ``referral_id``, a ``changed_at`` timestamp, and either ``is_deleted`` or the full
updated record. The latest change takes precedence, with ties broken by highest id. Any change supersedes the sheet row.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchbook.functions.columns import explode_rows
from vouchbook.functions.dates import midnight_literal
from vouchbook.operators.normalize import ids_to_string, parse_dates
from vouchbook.operators.ranking import count_by, top_n_per_group
from vouchbook.operators.timelines import Timelines, lead_value, lag_value, sum_before
from vouchbook.operators.versions import get_latest_versions, get_newer_versions
from vouchbook.schema import (
    ACTIVE,
    REFERRAL_ID,
    REFERRER,
    SHEET_COLUMNS,
    STATUS,
    normalize_sheet_columns,
)
from vouchbook.sources.batches import (
    BUCKET,
    BatchFolder,
    Table,
    id_range_partition_expr,
)
from vouchbook.sources.compaction import ROWS_PER_FILE, compact

VERSION_COLUMNS = ("changed_at", "change_id")
CHANGE_COLUMNS = (REFERRAL_ID, *VERSION_COLUMNS, "is_deleted")


def to_initial_changes(sheet: DataFrame) -> DataFrame:
    """Convert the sheet's rows to change records that sort before all other changes."""
    return sheet.withColumns(
        {
            "changed_at": F.lit(None).cast("timestamp_ntz"),
            "change_id": F.lit(None).cast("bigint"),
            "is_deleted": F.lit(False),
        }
    )


class RecordStore:
    """Maintains one current, normalized row per referral.

    Records are partitioned into ranges of ``ids_per_range`` ids, which must not change for the lifetime of a store. A
    merge reads only the affected partitions and writes only the changed records. Superseded versions remain in the
    files until ``compact``. Deleted records are kept permanently as tombstones, so that a late-arriving older update
    cannot restore them.
    """

    def __init__(self, spark: SparkSession, path: str, ids_per_range: int = 2**16):
        self._folder = BatchFolder(spark, path)
        self._records = Table(
            "records", id_range_partition_expr(REFERRAL_ID, ids_per_range)
        )

    def initialize(self, sheet: DataFrame) -> None:
        """Load the sheet, deduplicated by referral id, unless the store is already initialized."""
        if not self._folder.has_table(self._records):
            # A single shuffle both co-locates duplicates and limits the number of partitions each task writes.
            key_columns = [BUCKET, REFERRAL_ID]
            versions_df = self._records.partitioned(
                _select_stored_columns(to_initial_changes(sheet))
            ).repartitionByRange(*key_columns)
            with self._folder.new_batch("initial") as batch:
                batch.replace(
                    self._records,
                    _normalize_states(
                        get_latest_versions(versions_df, key_columns, key_columns)
                    ),
                )

    def merge(self, changes: DataFrame) -> None:
        """Upsert the changes that are newer than the stored versions. This is idempotent."""
        with self._folder.new_batch("changes") as batch:
            # Any change supersedes the initial sheet row, so compare only against previously merged changes.
            may_conflict = F.col("change_id").isNotNull() & self._records.is_near(
                changes
            )
            stored_changes = self._folder.read(self._records).where(may_conflict)
            newer_changes = get_newer_versions(
                _select_stored_columns(changes),
                stored_changes,
                REFERRAL_ID,
                VERSION_COLUMNS,
            )
            batch.write(self._records, _normalize_states(newer_changes))

    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> None:
        """Compact the store into fewer files, dropping superseded versions."""
        compact(
            self._folder,
            current={self._records: self._current},
            rows_per_file=rows_per_file,
        )

    def referrals(self) -> DataFrame:
        """The live records, each with the ``last_change_id`` that shaped it. A malformed date is null."""
        live_df = self._current().where(~F.col("is_deleted"))
        return live_df.select(
            REFERRAL_ID, *SHEET_COLUMNS, F.col("change_id").alias("last_change_id")
        )

    def _current(self) -> DataFrame:
        return get_latest_versions(
            self._folder.read(self._records), REFERRAL_ID, VERSION_COLUMNS
        )


def build_status_history(sheet: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each referral's subscription status, with versions numbered from 1.

    A delete closes a period and a reinsert opens one. ``valid_from`` is null for the sheet's initial status, and
    ``valid_to`` is null for the current status. Among changes with the same timestamp, only the last applies.
    """
    changed_at = F.col("changed_at")
    is_live = ~F.col("is_deleted")
    state = F.struct(is_live, F.when(is_live, F.col(STATUS)))
    periods = (
        Timelines.of(_states(sheet, changes, STATUS), REFERRAL_ID, VERSION_COLUMNS)
        .look(next_at=lead_value(changed_at))
        .where(changed_at.isNull() | ~changed_at.eqNullSafe(F.col("next_at")))
        .look(state_before=lag_value(state))
        .where(~state.eqNullSafe(F.col("state_before")))
        .look(
            earlier_periods=sum_before(is_live.cast("int")),
            valid_to=lead_value(changed_at),
        )
        .where(is_live)
    )
    version_no = (F.col("earlier_periods") + 1).cast("int")
    return periods.events().select(
        REFERRAL_ID,
        version_no.alias("version_no"),
        STATUS,
        changed_at.alias("valid_from"),
        "valid_to",
    )


def ranking_as_of(
    sheet: DataFrame, changes: DataFrame, as_of_dates: Sequence[date], places: int
) -> DataFrame:
    """Return the top referrers by active referrals as of 00:00 on each given date."""
    changed_at = F.col("changed_at")
    state = F.struct(
        *VERSION_COLUMNS,
        F.when(~F.col("is_deleted") & (F.col(STATUS) == ACTIVE), F.col(REFERRER)).alias(
            "name"
        ),
    )
    referrer_by_date = explode_rows(
        {
            "as_of": day,
            REFERRER: F.max(
                F.when(
                    changed_at.isNull() | (changed_at < midnight_literal(day)), state
                )
            )["name"],
        }
        for day in sorted(set(as_of_dates))
    )
    # Inactive sheet rows do not count toward any referrer, so they can be filtered out early.
    versions_df = _states(
        sheet.where(F.col(STATUS) == ACTIVE), changes, STATUS, REFERRER
    )
    return top_n_per_group(
        count_by(
            versions_df.groupBy(REFERRAL_ID).agg(referrer_by_date), within=["as_of"]
        ),
        "as_of",
        places,
    )


def _states(sheet: DataFrame, changes: DataFrame, *columns: str) -> DataFrame:
    return (
        to_initial_changes(sheet)
        .select(*CHANGE_COLUMNS, *columns)
        .union(changes.select(*CHANGE_COLUMNS, *columns))
    )


def _select_stored_columns(df: DataFrame) -> DataFrame:
    return normalize_sheet_columns(df).select(*CHANGE_COLUMNS, *SHEET_COLUMNS)


def _normalize_states(df: DataFrame) -> DataFrame:
    return ids_to_string(parse_dates(df)).select(df.columns)
