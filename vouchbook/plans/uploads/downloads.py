"""Export a filtered download of each uploaded workbook, preserving its original layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vouchbook.operators.filters import Selection
from vouchbook.plans.uploads.intake import ParsedUploads
from vouchbook.schema import CREATED, DATE_COLUMNS, HEADERS, ID_COLUMNS, SHEET_COLUMNS
from vouchbook.sources.files import Location
from vouchbook.sources.publishing import publishing
from vouchbook.sources.xlsx import read_export
from vouchbook.sources.xlsx.cells import raw_cells_to_row_xml
from vouchbook.sources.xlsx.writer import stage_sheets

_PREFIX = "workbook_"
_SPARK_TYPE_TO_CELL_KIND = {
    "string": "text",
    "bigint": "number",
    "double": "number",
    "timestamp_ntz": "date",
}


def write_downloads(
    uploads: DataFrame, selection: Selection, output_dir: str, *, strict: bool = False
) -> None:
    """Write each usable workbook's selected rows as one XLSX file in ``output_dir/downloads/workbook_ID``.

    Row order, column order and cell types are preserved, except that both date columns are written as dates, and phone
    and code as text. The end date defaults to each file's latest creation date. A workbook with no matching rows gets
    only its header row. Rejected files and rows go to ``unusable_files`` and ``quarantine``. The output directory is
    published atomically.
    """
    with publishing() as publication:
        staged = publication.stage(Location(uploads.sparkSession, output_dir))
        parsed = ParsedUploads.of(uploads, keep_cells=True)
        header_rows = parsed.workbooks.usable().sheet_rows.select(
            "workbook_id", "sheet_row", "headers"
        )
        referrals = parsed.admit(staged, strict).select(
            "workbook_id", "sheet_row", "cells", *SHEET_COLUMNS
        )

        # Partitioning by workbook is safe: a sheet is capped at about 1M rows, and one task must write its file anyway.
        window = Window.partitionBy("workbook_id").orderBy("sheet_row")
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        is_header = F.col("sheet_row") == 1
        rows = (
            header_rows.unionByName(referrals, allowMissingColumns=True)
            .withColumns(
                {
                    "headers": F.first("headers").over(full_window),
                    "latest": F.max(CREATED).over(full_window),
                }
            )
            .where(is_header | selection.selects(F.col("latest")))
            .sortWithinPartitions("workbook_id", "sheet_row")
        )
        cells = F.transform(
            "headers",
            lambda header: F.when(is_header, _text_cell(header)).otherwise(
                _cell(header)
            ),
        )
        stage_sheets(
            rows,
            staged / "downloads",
            F.concat(F.lit(_PREFIX), "workbook_id"),
            raw_cells_to_row_xml(cells),
        )


def read_downloads(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the downloads as one row per cell, including headers, with the source ``workbook_id`` and cell position."""
    rows = read_export(spark, f"{output_dir}/downloads").sheet_rows
    source_id = F.regexp_extract("file_name", f"^{_PREFIX}(-?[0-9]+)/", 1).cast(
        "bigint"
    )
    headers = F.first("headers").over(
        Window.partitionBy("workbook_id").orderBy("sheet_row")
    )

    def get_cell(header: Column) -> Column:
        return F.when(F.col("sheet_row") == 1, _text_cell(header)).otherwise(
            F.col("cells")[header]
        )

    return (
        rows.select(source_id.alias("workbook_id"), "sheet_row", "headers", "cells")
        .withColumn("headers", headers)
        .select(
            "workbook_id",
            "sheet_row",
            F.posexplode(F.transform("headers", get_cell)).alias(
                "column_position", "cell"
            ),
        )
        .where(F.col("cell").isNotNull())
        .withColumns(
            {"cell_kind": F.col("cell.kind"), "cell_text": F.col("cell.value")}
        )
        .replace(_SPARK_TYPE_TO_CELL_KIND, subset="cell_kind")
        .drop("cell")
    )


def _cell(header: Column) -> Column:
    cell = F.when(
        header.isin(*(HEADERS[name] for name in ID_COLUMNS)),
        _text_cell(F.col("cells")[header]["value"]),
    )
    for name in DATE_COLUMNS:
        cell = cell.when(
            header == HEADERS[name],
            _typed_cell("timestamp_ntz", F.col(name).cast("string")),
        )
    return cell.otherwise(F.col("cells")[header])


def _text_cell(text: Column) -> Column:
    return _typed_cell("string", text)


def _typed_cell(kind: str, text: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), text.alias("value"))
