"""Build the referral report directly from uploaded workbooks.

Each job atomically publishes one output directory, overwriting the output of any previous run.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchbook.operators.filters import Selection, select_referrals
from vouchbook.operators.normalize import admit
from vouchbook.operators.profiling import date_bounds, facet_values
from vouchbook.operators.ranking import count_by, count_distribution, rank_referrers
from vouchbook.plans.uploads.intake import ParsedUploads
from vouchbook.schema import SHEET_COLUMNS, with_workbook_headers
from vouchbook.sources.files import Location
from vouchbook.sources.publishing import publishing
from vouchbook.sources.xlsx import OTHER_CELLS, TooManyColumnsError
from vouchbook.sources.xlsx.writer import stage_workbooks
from vouchbook.workspace import materialize, materialize_with_metrics, run_concurrently

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Report:
    """Report result: the ranking sorted by rank, whether any row had a creation date, and the export error, if any."""

    ranking: DataFrame
    has_valid_dates: bool
    export_problem: str | None = None


def run_report(
    uploads: DataFrame, selection: Selection, output_dir: str, *, strict: bool = False
) -> Report:
    """Run the full report, parsing each workbook and each date only once.

    In addition to the ``export_detail`` output, write Parquet tables for the filter options (``facet_values`` and
    ``date_bounds`` before filtering, ``referral_counts`` after the row filters) and the ``ranking``, whose files are
    sorted by rank. If the populated columns exceed the sheet column limit, only the XLSX export is skipped.
    """
    with publishing() as publication:
        staged = publication.stage(Location(uploads.sparkSession, output_dir))
        parsed = ParsedUploads.of(uploads)
        referrals = parsed.admit(staged, strict)
        bounds = date_bounds(referrals).withColumn(
            "has_valid_dates", F.col("min_date").isNotNull()
        )
        end_date = materialize_with_metrics(
            bounds, str(staged / "date_bounds"), last=F.max("end_date")
        )[1]["last"]
        if not end_date:
            _log.warning(
                "The dates are not valid: no row has a creation date, so the report in %s is empty.",
                output_dir,
            )
        detail = select_referrals(
            referrals, replace(selection, end=selection.end or end_date)
        )

        def write_ranking() -> DataFrame:
            counts = materialize(count_by(detail))
            count_distribution(counts).write.parquet(str(staged / "referral_counts"))
            ranked = rank_referrers(counts, selection.counts)
            ranked.write.parquet(str(staged / "ranking"))
            return ranked

        def write_download() -> str | None:
            try:
                _export(detail, parsed, staged)
            except TooManyColumnsError as error:
                _log.error("The report in %s has no download. %s", output_dir, error)
                return str(error)
            return None

        def write_facet_values() -> None:
            facet_values(parsed.rows).write.parquet(str(staged / "facet_values"))

        ranking, export_error, _ = run_concurrently(
            uploads.sparkSession, write_ranking, write_download, write_facet_values
        )
    return Report(ranking, bool(end_date), export_error)


def export_detail(
    uploads: DataFrame, selection: Selection, output_dir: str, *, strict: bool = False
) -> None:
    """Write the selected rows, with every column of every usable workbook, as XLSX files to ``output_dir/detail``.

    Rejected files and rows go to the Parquet tables ``unusable_files`` and ``quarantine`` in ``output_dir``.
    """
    with publishing() as publication:
        staged = publication.stage(Location(uploads.sparkSession, output_dir))
        parsed = ParsedUploads.of(uploads)
        detail = select_referrals(
            admit(parsed.rows, quarantine=False, strict=strict), selection
        )
        run_concurrently(
            uploads.sparkSession,
            lambda: _export(detail, parsed, staged),
            lambda: parsed.admit(staged),
        )


def _export(detail: DataFrame, parsed: ParsedUploads, staged: Location) -> None:
    """Stage the detail rows as XLSX files, dropping empty extra columns if the column limit is exceeded.

    A single cell far to the right of the data can add thousands of empty columns.
    """
    try:
        headers = parsed.workbooks.usable().extra_headers()
    except TooManyColumnsError:
        headers = parsed.workbooks.usable().extra_headers(
            among=detail.select(F.explode(F.map_keys(OTHER_CELLS)))
        )
    rows = with_workbook_headers(detail.select(*SHEET_COLUMNS, OTHER_CELLS))
    stage_workbooks(rows, staged / "detail", extra_headers=headers)
