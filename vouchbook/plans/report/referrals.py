"""The three report outputs: referral detail, referrer ranking and XLSX export.

Each accepts a raw or already normalized sheet. See ``admit`` for the ``quarantine`` and ``strict`` options.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchbook.functions.dates import midnight_literal
from vouchbook.operators.filters import Selection, filter_date_range, select_referrals
from vouchbook.operators.normalize import QuarantineOption, admit, filter_dated_rows
from vouchbook.operators.ranking import count_by, rank_referrers
from vouchbook.plans.report.exports import ExportFolder
from vouchbook.schema import CREATED
from vouchbook.sources.publishing import Mode


def referral_detail(
    sheet: DataFrame,
    selection: Selection = Selection(),
    *,
    quarantine: QuarantineOption = True,
    strict: bool = False,
) -> DataFrame:
    """Return the normalized rows that match the selection, keeping all columns and duplicates."""
    return select_referrals(
        admit(sheet, quarantine=quarantine, strict=strict), selection
    )


def top_referrers(
    sheet: DataFrame,
    selection: Selection = Selection(),
    *,
    limit: int | None = None,
    quarantine: QuarantineOption = True,
    strict: bool = False,
) -> DataFrame:
    """Return each referrer's name, selected row count (``cuenta``) and rank (``place``), ordered by rank."""
    detail_df = referral_detail(sheet, selection, quarantine=quarantine, strict=strict)
    return rank_referrers(count_by(detail_df), selection.counts, limit)


def export_referrals(
    sheet: DataFrame,
    selection: Selection,
    output_dir: str,
    mode: Mode = "append",
    *,
    export_id: str | None = None,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Export the detail rows with ``ExportFolder.write`` and return a lazy DataFrame over all exports in the folder.

    Quarantined rows are published with the export's files: in its own subfolder, or under its id in ``quarantine``.
    """
    exports = ExportFolder(sheet.sparkSession, output_dir, quarantine)
    exports.write(sheet, selection, mode, export_id=export_id, strict=strict)
    return exports.referrals()


def filter_whole_days(sheet: DataFrame, start: date, end: date) -> DataFrame:
    """Return the rows created on any day in the range. ``in_midnight_range`` is false after 00:00 on the end date."""
    filtered_df = filter_date_range(
        filter_dated_rows(sheet), CREATED, start, end, whole_end_day=True
    )
    return filtered_df.withColumn(
        "in_midnight_range", F.col(CREATED) <= midnight_literal(end)
    )
