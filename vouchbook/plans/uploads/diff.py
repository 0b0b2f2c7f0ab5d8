"""Row-level diffs between consecutive uploads of the same file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchbook.functions.columns import explode_rows
from vouchbook.operators.timelines import Timelines, lag_value
from vouchbook.schema import HEADERS, REFERRAL_ID, SHEET_COLUMNS
from vouchbook.sources.xlsx import OTHER_CELLS, Workbooks


def diff_versions(uploads: DataFrame) -> DataFrame:
    """Return the referrals ``added``, ``removed`` or ``changed`` in each usable upload since the previous version.

    Rows are matched on ``referral_id``, so uploads without that header are not treated as versions. Duplicate IDs in a
    sheet resolve to the first row. ``changed_headers`` lists the required headers whose cell text differs.
    """
    workbooks = Workbooks.of(uploads).usable().materialized()
    records = workbooks.rows().select(
        F.col("workbook_id").alias("source"),
        F.col(OTHER_CELLS)[REFERRAL_ID]["value"].alias(REFERRAL_ID),
        F.struct("sheet_row", *SHEET_COLUMNS).alias("row"),
    )
    exploded_pairs = _pair_consecutive_versions(workbooks).select(
        "*",
        explode_rows(
            [
                {"source": F.col("workbook_id")},
                {"source": F.col("previous_workbook_id")},
            ]
        ),
    )
    is_new = F.col("source") == F.col("workbook_id")
    row_pairs = (
        records.where(F.col(REFERRAL_ID).isNotNull())
        .join(exploded_pairs, "source")
        .groupBy("workbook_id", REFERRAL_ID, "previous_workbook_id")
        .agg(
            F.min(F.when(is_new, F.col("row"))).alias("new"),
            F.min(F.when(~is_new, F.col("row"))).alias("old"),
        )
    )

    new, old = F.col("new"), F.col("old")
    kind = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    changed_header_exprs = (
        F.when((kind == "changed") & ~new[column].eqNullSafe(old[column]), header)
        for column, header in HEADERS.items()
    )
    changed_headers = F.array_sort(F.array_compact(F.array(*changed_header_exprs)))
    return (
        row_pairs.withColumns({"change_kind": kind, "changed_headers": changed_headers})
        .where((F.col("change_kind") != "changed") | (F.size("changed_headers") > 0))
        .drop("new", "old")
    )


def _pair_consecutive_versions(workbooks: Workbooks) -> DataFrame:
    versions = workbooks.files().where(F.array_contains("extra_headers", REFERRAL_ID))
    order_by = ["uploaded_at", "workbook_id"]
    return (
        Timelines.of(versions.select("file_name", *order_by), "file_name", order_by)
        .look(previous_workbook_id=lag_value(F.col("workbook_id")))
        .where(F.col("previous_workbook_id").isNotNull())
        .events()
        .select("workbook_id", "previous_workbook_id")
    )
