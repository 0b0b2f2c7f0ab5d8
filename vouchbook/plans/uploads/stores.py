"""Persistent stores for referrals from uploaded workbooks, so that each file is parsed only once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchbook.functions.columns import all_of
from vouchbook.operators.normalize import prepare_quarantine_rows, normalize
from vouchbook.operators.versions import get_latest_versions, get_newer_versions
from vouchbook.plans.store.deliveries import (
    QUARANTINE,
    REFERRALS,
    compact_referrals,
    read_stored_referrals,
)
from vouchbook.plans.uploads.intake import ParsedUploads
from vouchbook.schema import CREATED
from vouchbook.sources.batches import BATCH, BatchFolder, Table
from vouchbook.sources.compaction import ROWS_PER_FILE, compact
from vouchbook.sources.xlsx.uploads import LISTING_COLUMNS, list_uploads, load_uploads
from vouchbook.workspace import checkpoint, materialize, run_concurrently

_VERSION = ("uploaded_at", "workbook_id")
_IDS = ("content_id", "workbook_id")
_LOAD_LOG = Table("load_log")
_SEEN_FILES = Table("seen_files")
_UNUSABLE_FILES = Table("unusable_files")
_SHEETS = Table("sheets")
_VERSIONS = Table("versions")


class WorkbookStore:
    """Stores all usable uploads and re-uploads, partitioned by creation month, with a quarantine and a load log."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = BatchFolder(spark, path)

    def ingest_folder(self, folder: str) -> None:
        """Incrementally ingest new and modified files under a directory, regardless of how they are named or dated.

        A file is opened only if its name, timestamp or size changed since it was last seen, and adds no rows if its
        content is unchanged. A file that reverts to earlier content is treated as a regular re-upload.
        """
        listing = list_uploads(self._spark, folder)
        if has_state := self._folder.has_table(_SEEN_FILES):
            seen_files = self._last_seen().select(
                "file_name", F.struct("*").alias("last")
            )
            is_unchanged = all_of(
                F.col(name).eqNullSafe(F.col("last")[name]) for name in LISTING_COLUMNS
            )
            listing = listing.join(seen_files, "file_name", "left").where(~is_unchanged)
        last_ids = {
            f"last_{name}": (F.col("last")[name] if has_state else F.lit(None)).cast(
                "bigint"
            )
            for name in _IDS
        }
        listing = materialize(listing.withColumns(last_ids).drop("last"))
        if has_state and listing.isEmpty():
            return
        # Derive the version ID from the content and the previous version, so a resumed run produces the same ID.
        is_same_content = F.col("content_id") == F.col("last_content_id")
        version_id = F.when(is_same_content, F.col("last_workbook_id")).otherwise(
            F.xxhash64("content_id", "last_workbook_id")
        )
        uploads = load_uploads(listing, folder).withColumnRenamed(
            "workbook_id", "content_id"
        )
        # Checkpoint to read each file only once, because it may change during the load.
        self.ingest(
            uploads := checkpoint(uploads.withColumn("workbook_id", version_id))
        )
        with self._folder.new_batch("listing") as batch:
            batch.write(_SEEN_FILES, uploads.select(*LISTING_COLUMNS, *_IDS))

    def ingest(self, uploads: DataFrame) -> None:
        """Ingest uploads not yet in the load log. Referrals, quarantine and log are committed atomically."""
        if self._folder.has_table(_LOAD_LOG):
            new_ids = materialize(
                uploads.select("workbook_id").join(
                    self.load_log(), "workbook_id", "left_anti"
                )
            )
            if new_ids.isEmpty():
                return
            uploads = uploads.join(new_ids, "workbook_id", "left_semi")
        parsed = ParsedUploads.of(uploads)
        with self._folder.new_batch("uploads") as batch:
            stored, quarantined = run_concurrently(
                uploads.sparkSession,
                lambda: batch.write(REFERRALS, normalize(parsed.rows)),
                lambda: batch.write(QUARANTINE, prepare_quarantine_rows(parsed.rows)),
            )
            batch.write(
                _LOAD_LOG, _load_log(parsed.workbooks.files(), stored, quarantined)
            )

    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
        """Compact the referral, quarantine and log tables; see ``compact_referrals``."""
        return compact_referrals(
            self._folder,
            rows_per_file,
            {_LOAD_LOG: self.load_log, _SEEN_FILES: self._last_seen},
        )

    def referrals(self) -> DataFrame:
        """Return the normalized rows with their workbook, sheet row, extra cells and ``created_month``."""
        return read_stored_referrals(self._folder)

    def quarantine(self) -> DataFrame:
        """The rows with a malformed date, with the reason."""
        return self._folder.read(QUARANTINE)

    def load_log(self) -> DataFrame:
        """Return one row per upload with its ``outcome``, any failure reason, and stored and quarantined row counts."""
        return self._folder.read(_LOAD_LOG)

    def _last_seen(self) -> DataFrame:
        return get_latest_versions(
            self._folder.read(_SEEN_FILES, with_batch=True), "file_name", [BATCH]
        ).drop(BATCH)


class LatestWorkbookStore:
    """Stores the rows of the latest usable upload for each file name, regardless of arrival order.

    Superseded rows are hidden as soon as a refresh commits, and are dropped when ``compact`` rewrites the table.
    A refresh reads only the small versions table, never the stored rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = BatchFolder(spark, path)

    def refresh(self, batch_name: str, uploads: DataFrame) -> None:
        """Replace the rows of each file that has a newer version in the batch. Skip batches already committed."""
        if batch_name in self._folder.batch_names():
            return
        parsed = ParsedUploads.of(uploads)
        incoming_versions = (
            parsed.workbooks.usable().files().select("file_name", *_VERSION)
        )
        with self._folder.new_batch(batch_name) as batch:
            new_versions = batch.write(_VERSIONS, self._winners(incoming_versions))
            batch.write(
                _SHEETS,
                normalize(parsed.rows).join(new_versions, "workbook_id", "left_semi"),
            )
            batch.write(QUARANTINE, prepare_quarantine_rows(parsed.rows))
            batch.write(_UNUSABLE_FILES, parsed.workbooks.unusable_files())

    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> None:
        """Compact the store, dropping superseded versions."""
        current = {_SHEETS: self.referrals, _VERSIONS: self._current_versions}
        compact(
            self._folder,
            QUARANTINE,
            _UNUSABLE_FILES,
            current=current,
            rows_per_file=rows_per_file,
        )

    def referrals(self) -> DataFrame:
        """Return the normalized rows of the current versions."""
        return self._folder.read(_SHEETS).join(
            self._current_versions(), "workbook_id", "left_semi"
        )

    def quarantine(self) -> DataFrame:
        """The rows with a malformed date in any version, with the reason."""
        return self._folder.read(QUARANTINE)

    def unusable_files(self) -> DataFrame:
        """Return the uploads that were skipped because they are unreadable or lack required headers."""
        return self._folder.read(_UNUSABLE_FILES)

    def _current_versions(self) -> DataFrame:
        return get_latest_versions(self._folder.read(_VERSIONS), "file_name", _VERSION)

    def _winners(self, incoming_versions: DataFrame) -> DataFrame:
        if not self._folder.has_table(_VERSIONS):
            return get_latest_versions(incoming_versions, "file_name", _VERSION)
        return get_newer_versions(
            incoming_versions, self._folder.read(_VERSIONS), "file_name", _VERSION
        )


def _load_log(files: DataFrame, stored: DataFrame, quarantined: DataFrame) -> DataFrame:
    written = stored.select(
        "workbook_id", CREATED, F.lit(True).alias("is_stored")
    ).unionByName(
        quarantined.select("workbook_id", F.lit(False).alias("is_stored")),
        allowMissingColumns=True,
    )
    workbook_stats = written.groupBy("workbook_id").agg(
        F.count_if("is_stored").alias("n_stored"),
        F.count_if(~F.col("is_stored")).alias("n_quarantined"),
        F.min(CREATED).alias("first_created"),
        F.max(CREATED).alias("last_created"),
    )
    outcome = (
        F.when(F.col("is_usable"), "loaded")
        .when(F.col("is_readable"), "missing_headers")
        .otherwise("unreadable")
    )
    return (
        files.select(
            "workbook_id",
            "file_name",
            "uploaded_at",
            outcome.alias("outcome"),
            "error",
            "missing_headers",
        )
        .join(workbook_stats, "workbook_id", "left")
        .fillna({"n_stored": 0, "n_quarantined": 0})
    )
