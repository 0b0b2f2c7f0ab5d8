"""Evaluate all saved report requests together, using a fixed number of scans regardless of the request count.

A request has a ``request_id``, a ``start_date`` and ``end_date``, the lists ``statuses``, ``installs``,
``site_states`` and ``cuentas``, and ``wants_export``. The filter fields have the same semantics as in ``Selection``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchbook.functions.columns import all_of
from vouchbook.functions.dates import to_calendar_date, truncate_to_day
from vouchbook.operators.normalize import QuarantineOption, admit
from vouchbook.operators.ranking import count_by, with_group_position
from vouchbook.schema import (
    COUNT,
    CREATED,
    CATEGORICAL_COLUMNS,
    HEADERS,
    INSTALL_VALID,
    REFERRAL_ID,
    REFERRER,
    SITE_STATE,
    STATUS,
    with_workbook_headers,
)
from vouchbook.sources.files import Location
from vouchbook.sources.publishing import publishing
from vouchbook.sources.xlsx import read_export
from vouchbook.sources.xlsx.writer import stage_subfolders
from vouchbook.workspace import materialize, run_concurrently

REQUEST_ID = "request_id"

_FACET_TO_REQUEST_COLUMN = {
    STATUS: "statuses",
    INSTALL_VALID: "installs",
    SITE_STATE: "site_states",
}


def compute_saved_rankings(
    sheet: DataFrame, requests: DataFrame, *, quarantine: QuarantineOption = True
) -> DataFrame:
    """Compute the referrer ranking for every request. See ``admit`` for the ``quarantine`` option."""
    referrals = admit(sheet, quarantine=False).select(
        REFERRER, CREATED, *CATEGORICAL_COLUMNS
    )
    ranking_df, _ = run_concurrently(
        sheet.sparkSession,
        lambda: _rank_per_request(referrals, requests),
        lambda: admit(sheet, quarantine=quarantine),
    )
    return ranking_df


def write_saved_exports(
    sheet: DataFrame,
    requests: DataFrame,
    output_dir: str,
    *,
    quarantine: str | None = None,
) -> DataFrame:
    """Export each request with ``wants_export`` set to ``output_dir/request_ID``, overwriting all of ``output_dir``.

    Quarantined rows are published with the exports, by default to ``output_dir/quarantine``. Returns a manifest built
    from the written files, with each request's row count, distinct referral count and first and last creation date.
    """
    spark = sheet.sparkSession
    export_requests = requests.where("wants_export")
    subfolder = F.concat(F.lit("request_"), REQUEST_ID).alias("_subfolder")
    with publishing() as publication:
        staging_dir = publication.stage(Location(spark, output_dir))
        quarantine_dir = (
            publication.stage(Location(spark, quarantine))
            if quarantine
            else staging_dir / "quarantine"
        )
        export_df = with_workbook_headers(
            match_requests(admit(sheet, quarantine=quarantine_dir), export_requests)
        )
        stage_subfolders(
            export_df.select("*", subfolder).drop(REQUEST_ID),
            staging_dir,
            export_requests.select(subfolder),
        )

    schema = export_df.select(REFERRAL_ID, HEADERS[CREATED]).schema
    export_stats_df = (
        read_export(spark, output_dir, schema.names)
        .table(schema, lineage=True)
        .groupBy(F.substring_index("_source_file", "/", 1).alias("_subfolder"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(REFERRAL_ID).alias("n_referrals"),
            F.min(to_calendar_date(HEADERS[CREATED])).alias("first_day"),
            F.max(to_calendar_date(HEADERS[CREATED])).alias("last_day"),
        )
    )
    manifest_df = export_requests.select(REQUEST_ID, subfolder).join(
        export_stats_df, "_subfolder", "left"
    )
    return manifest_df.drop("_subfolder").fillna({"n_rows": 0, "n_referrals": 0})


def match_requests(referrals: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one row per normalized referral and matching request, with the ``request_id``.

    Requests are exploded to one row per month that overlaps the data, so the month can serve as an equi-join key.
    The exploded requests are materialized so that Spark decides whether to broadcast them from their actual size.
    """
    first_day = referrals.select(to_calendar_date(F.min(CREATED))).scalar()
    last_day = referrals.select(to_calendar_date(F.max(CREATED))).scalar()
    request_months_df = materialize(
        requests.withColumns(
            {
                column: F.sort_array(column)
                for column in _FACET_TO_REQUEST_COLUMN.values()
            }
        )
        .withColumns(
            {"_from": F.greatest("start_date", first_day), "_last_day": last_day}
        )
        .withColumns(
            {
                "_to": F.least("end_date", "_last_day"),
                "end_date": F.coalesce("end_date", "_last_day"),
            }
        )
        .where(F.col("_from") <= F.col("_to"))
        .withColumn(
            "_month", F.explode(F.sequence(_month_index("_from"), _month_index("_to")))
        )
    )
    join_condition = all_of(
        [
            _month_index(referrals[CREATED]) == request_months_df["_month"],
            referrals[CREATED].between(
                truncate_to_day(request_months_df["_from"]),
                truncate_to_day(request_months_df["end_date"]),
            ),
            *(
                _matches_saved_choices(referrals[facet], request_months_df[column])
                for facet, column in _FACET_TO_REQUEST_COLUMN.items()
            ),
        ]
    )
    return referrals.join(request_months_df, join_condition).select(
        referrals["*"], request_months_df[REQUEST_ID]
    )


def _rank_per_request(referrals: DataFrame, requests: DataFrame) -> DataFrame:
    counts_df = count_by(match_requests(referrals, requests), within=[REQUEST_ID])
    filtered_df = (
        counts_df.join(
            requests.select(REQUEST_ID, F.sort_array("cuentas").alias("cuentas")),
            REQUEST_ID,
        )
        .where(_matches_saved_choices(F.col(COUNT), F.col("cuentas")))
        .drop("cuentas")
    )
    return with_group_position(filtered_df, REQUEST_ID)


def _matches_saved_choices(value: Column, sorted_choices: Column) -> Column:
    """Check whether a value matches a saved list. Nulls sort first, so only the first element needs a null check."""
    is_unfiltered = sorted_choices.isNull() | (F.size(sorted_choices) == 0)
    has_null = F.get(sorted_choices, 0).isNull()
    return is_unfiltered | F.when(value.isNull(), has_null).otherwise(
        F.array_contains(sorted_choices, value)
    )


def _month_index(date_col: Column | str) -> Column:
    return F.year(date_col) * 12 + F.month(date_col)
