"""Predefined referral report queries over the tables in a data folder.

Side outputs, such as quarantined rows, are written to a new scratch folder under the session's shared folder. Queries
that cover a single step of the report skip the quarantine write, which the full report handles.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchbook.functions.dates import midnight_literal
from vouchbook.operators import filters, normalize, profiling, ranking
from vouchbook.operators.filters import Selection
from vouchbook.operators.skew import ensure_parallelism
from vouchbook.plans.report import facets, referrals, saved
from vouchbook.plans.report.exports import EXPORT_ID, ExportFolder
from vouchbook.schema import (
    CODE,
    COUNT,
    CREATED,
    DATE_COLUMNS,
    INSTALL_VALID,
    PHONE,
    REFERRAL_ID,
    REFERRER,
    SITE_STATE,
    STATUS,
)
from vouchbook.sources.tables import read_table
from vouchbook.workspace import new_scratch_path

FIRST_HALF_OF_2023 = (date(2023, 1, 1), date(2023, 6, 30))
VALID_INSTALLATIONS = Selection(date(2022, 1, 1), date(2023, 12, 31), installs=["si"])


def top_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank referrers by active or paused referrals with a valid installation, from July 2022 to November 2023."""
    selection = Selection(
        date(2022, 7, 1),
        date(2023, 11, 30),
        statuses=["activa", "pausada"],
        installs=["si"],
    )
    return referrals.top_referrers(
        _read_referrals(spark, data_dir),
        selection,
        quarantine=new_scratch_path(spark, "quarantine"),
    )


def referral_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return referral detail rows for installed or scheduled sites in the first half of 2023."""
    selection = Selection(
        *FIRST_HALF_OF_2023,
        statuses=["activa", "cancelada", None],
        installs=["si", None],
        site_states=["instalado", "agendado"],
    )
    return referrals.referral_detail(
        _read_referrals(spark, data_dir),
        selection,
        quarantine=new_scratch_path(spark, "quarantine"),
    )


def xlsx_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the valid installations of 2022 and 2023 as XLSX, and read the exported rows back."""
    return referrals.export_referrals(
        ensure_parallelism(_read_referrals(spark, data_dir)),
        VALID_INSTALLATIONS,
        new_scratch_path(spark, "export"),
    )


def xlsx_export_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append two deliveries to one XLSX folder, and return their quarantined rows with the quarantine reason."""
    quarantine_df = _build_appended_exports(spark, data_dir).quarantine()
    return quarantine_df.select(
        EXPORT_ID, REFERRAL_ID, *DATE_COLUMNS, normalize.QUARANTINE_REASON
    )


def xlsx_export_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append two deliveries to one XLSX folder, and reconcile each one's files and quarantine with its receipt."""
    return _build_appended_exports(spark, data_dir).ledger().drop("n_files")


def saved_report_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the referrer ranking for every saved request."""
    requests = read_table(spark, data_dir, "report_requests")
    return saved.compute_saved_rankings(
        _read_referrals(spark, data_dir),
        requests,
        quarantine=new_scratch_path(spark, "quarantine"),
    )


def saved_report_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every saved request with ``wants_export`` set, and return the manifest."""
    sheet = ensure_parallelism(_read_referrals(spark, data_dir))
    requests = read_table(spark, data_dir, "report_requests")
    return saved.write_saved_exports(
        sheet, requests, new_scratch_path(spark, "saved-exports")
    )


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's creation and installation timestamps, flagging malformed values."""
    parsed_df = normalize.parse_dates(_read_referrals(spark, data_dir))
    return parsed_df.select(
        REFERRAL_ID, *DATE_COLUMNS, *normalize.MALFORMED_FLAGS.values()
    )


def ids_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each row's phone and code to strings, in both the normalized and the legacy export format."""
    sheet = _read_referrals(spark, data_dir)
    return sheet.select(
        REFERRAL_ID,
        normalize.format_id(sheet, PHONE).alias(PHONE),
        normalize.format_id(sheet, CODE).alias(CODE),
        normalize.format_id(sheet, PHONE, legacy=True).alias("phone_legacy"),
        normalize.format_id(sheet, CODE, legacy=True).alias("codigo_legacy"),
    )


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available values for the three facet filters."""
    return profiling.facet_values(_read_referrals(spark, data_dir))


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest creation time, the default date range and the number of rows it excludes."""
    return profiling.date_bounds(_read_referrals(spark, data_dir))


def default_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range used when no dates are selected, derived from the valid rows."""
    return profiling.date_bounds(_read_valid_referrals(spark, data_dir)).select(
        "start_date", "end_date"
    )


def validate_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the sheet's dates are valid for reporting."""
    return profiling.validate_dates(_read_referrals(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing values, cardinality and most frequent value of each required column."""
    return profiling.column_profile(_read_referrals(spark, data_dir))


def filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized referrals created in the first half of 2023."""
    return filters.filter_date_range(
        _read_valid_referrals(spark, data_dir), CREATED, *FIRST_HALF_OF_2023
    )


def filter_whole_end_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all March 2023 referrals, flagging whether a range ending at 00:00 on the last day includes each."""
    march_df = referrals.filter_whole_days(
        _read_referrals(spark, data_dir), date(2023, 3, 1), date(2023, 3, 31)
    )
    return march_df.select(REFERRAL_ID, REFERRER, CREATED, "in_midnight_range")


def filter_subscription_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized referrals whose subscription status is cancelled or null."""
    return filters.filter_in(
        _read_valid_referrals(spark, data_dir), STATUS, ["cancelada", None]
    )


def filter_install_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized referrals with a valid installation."""
    return filters.filter_in(
        _read_valid_referrals(spark, data_dir), INSTALL_VALID, ["si"]
    )


def filter_site_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized referrals at sites that are scheduled or under construction."""
    return filters.filter_in(
        _read_valid_referrals(spark, data_dir), SITE_STATE, ["agendado", "en obra"]
    )


def project_referrer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the referrer of every row in the default date range, as input to the ranking."""
    return referrals.referral_detail(
        _read_referrals(spark, data_dir), quarantine=False
    ).select(REFERRER)


def referrer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per referrer in the default date range."""
    return ranking.count_by(project_referrer(spark, data_dir))


def distinct_referral_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count filter's choices for active referrals, with the number of referrers per count."""
    active_df = referrals.referral_detail(
        _read_referrals(spark, data_dir),
        Selection(statuses=["activa"]),
        quarantine=False,
    )
    return ranking.count_distribution(ranking.count_by(active_df))


def filter_by_referral_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the referrers with exactly 2, 5 or 10 referrals in the default date range."""
    return filters.filter_in(referrer_counts(spark, data_dir), COUNT, [2, 5, 10])


def filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the filter funnel for active or paused referrals with a valid installation in the first half of 2023."""
    selection = Selection(
        *FIRST_HALF_OF_2023,
        statuses=["activa", "pausada"],
        installs=["si"],
        site_states=["instalado", None],
    )
    return facets.filter_funnel(_read_referrals(spark, data_dir), selection)


def facet_counts_under_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows for each facet value in the first half of 2023, with the other filters applied."""
    selection = Selection(
        *FIRST_HALF_OF_2023,
        statuses=["activa", None],
        installs=["si"],
        site_states=["instalado", "agendado"],
    )
    return facets.facet_counts(_read_referrals(spark, data_dir), selection)


def facet_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count referrals and referrers for every combination of the three facets, with all subtotals."""
    return facets.facet_cube(_read_referrals(spark, data_dir))


def _read_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "referrals")


def _build_appended_exports(spark: SparkSession, data_dir: str) -> ExportFolder:
    """Export the valid installations entered before July 2023, then export the rest twice to simulate a retry."""
    sheet = _read_referrals(spark, data_dir)
    is_before_cutoff = F.col("entered_at") < midnight_literal(date(2023, 7, 1))
    exports = ExportFolder(
        spark,
        new_scratch_path(spark, "exports"),
        quarantine=new_scratch_path(spark, "quarantine"),
    )
    for export_id, condition in [
        ("until-2023-06", is_before_cutoff),
        ("from-2023-07", ~is_before_cutoff),
        ("from-2023-07", ~is_before_cutoff),
    ]:
        exports.write(
            ensure_parallelism(sheet.where(condition)),
            VALID_INSTALLATIONS,
            export_id=export_id,
        )
    return exports


def _read_valid_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.admit(_read_referrals(spark, data_dir), quarantine=False)
