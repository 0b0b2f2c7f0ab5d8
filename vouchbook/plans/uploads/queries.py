"""Predefined queries on the ``workbooks`` table in a data directory.

Queries write their output to a new subdirectory of the session's shared scratch directory.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchbook.operators.filters import Selection
from vouchbook.operators.normalize import parse_dates
from vouchbook.operators.skew import ensure_parallelism
from vouchbook.plans.uploads.diff import diff_versions
from vouchbook.plans.uploads.downloads import read_downloads, write_downloads
from vouchbook.plans.uploads.report import export_detail, run_report
from vouchbook.plans.uploads.stores import LatestWorkbookStore, WorkbookStore
from vouchbook.schema import REFERRAL_ID, SHEET_COLUMNS
from vouchbook.sources.tables import split_into_arrival_batches, read_table
from vouchbook.sources.xlsx import OTHER_CELLS, Workbooks, read_export
from vouchbook.workspace import new_scratch_path


def workbook_referral_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full report on all uploads with the default selection, and return the ranking."""
    return run_report(
        _read_uploads(spark, data_dir),
        Selection(),
        new_scratch_path(spark, "workbook-report"),
    ).ranking


def workbook_detail_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the uploaded active and paused referrals from 2023-01-01 to 2023-12-01, and read the export back."""
    selection = Selection(
        date(2023, 1, 1), date(2023, 12, 1), statuses=["activa", "pausada"]
    )
    output_dir = new_scratch_path(spark, "workbook-export")
    export_detail(_read_uploads(spark, data_dir), selection, output_dir)
    exported = read_export(spark, f"{output_dir}/detail").rows()
    other_cells = F.col(OTHER_CELLS)
    return parse_dates(exported).select(
        other_cells[REFERRAL_ID]["value"].alias(REFERRAL_ID),
        *SHEET_COLUMNS,
        F.size(F.array_remove(F.map_keys(other_cells), REFERRAL_ID)).alias(
            "n_other_cells"
        ),
    )


def per_workbook_download(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a download for each usable upload over its own default date range, and return all exported cells."""
    output_dir = new_scratch_path(spark, "workbook-downloads")
    write_downloads(_read_uploads(spark, data_dir), Selection(), output_dir)
    return read_downloads(spark, output_dir)


def workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all uploads into a new store, and return its load log."""
    store = WorkbookStore(spark, new_scratch_path(spark, "workbook-store"))
    store.ingest(_read_uploads(spark, data_dir))
    return store.load_log().drop("uploaded_at", "error", "missing_headers")


def workbook_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploads batch by batch into a new store that keeps each file's latest version, and return its rows."""
    store = LatestWorkbookStore(spark, new_scratch_path(spark, "latest-workbooks"))
    for batch_name, uploads in split_into_arrival_batches(
        _read_uploads(spark, data_dir), "workbook_id"
    ).items():
        store.refresh(batch_name, uploads)
    return store.referrals().select(
        "file_name", "sheet_row", "workbook_id", *SHEET_COLUMNS
    )


def workbook_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the referrals added, removed or changed by each re-upload."""
    return diff_versions(_read_uploads(spark, data_dir))


def workbook_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing required headers and the extra headers of each upload."""
    return (
        Workbooks.of(_read_uploads(spark, data_dir), wanted=())
        .files()
        .drop("uploaded_at", "error")
    )


def xlsx_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data rows of all readable uploads as text, with their source. Record unusable files separately."""
    workbooks = Workbooks.of(_read_uploads(spark, data_dir)).materialized()
    workbooks.unusable_files().write.parquet(new_scratch_path(spark, "unusable-files"))
    other_cells = F.transform(
        F.map_entries(OTHER_CELLS),
        lambda cell: F.struct(
            cell.key.alias("header"), cell.value.value.alias("value")
        ),
    )
    return workbooks.rows().select(
        "workbook_id", "sheet_row", *SHEET_COLUMNS, other_cells.alias(OTHER_CELLS)
    )


def xlsx_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each header in the uploads with its observed cell types and their inferred common type."""
    return Workbooks.of(_read_uploads(spark, data_dir)).column_types()


def _read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "workbooks"))
