"""Write a DataFrame to a folder of XLSX files."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchbook.functions.columns import sum_or_zero
from vouchbook.sources.files import Location
from vouchbook.sources.publishing import Mode, publishing
from vouchbook.sources.xlsx import pack
from vouchbook.sources.xlsx.cells import build_headers_and_row_xml
from vouchbook.sources.xlsx.uploads import list_uploads
from vouchbook.workspace import (
    limit_arrow_batch_size,
    materialize,
    materialize_with_metrics,
)

cloudpickle.register_pickle_by_value(pack)

# A sheet holds at most 1,048,576 rows, including the header.
MAX_DATA_ROWS = 1_048_575
# Files of this size open quickly, and workbooks are not splittable on read.
DEFAULT_DATA_ROWS = 100_000

_FILE_REPORT_SCHEMA = (
    "subfolder string, file_name string, size bigint, hash bigint, crc bigint"
)


class WriteSummary(NamedTuple):
    """Metrics for a write. ``digest`` is an order-independent hash of the rows; ``checksum`` sums the file CRCs."""

    n_files: int
    n_rows: int
    digest: int
    checksum: int


def write_workbooks(
    df: DataFrame,
    folder: str,
    mode: Mode = "append",
    *,
    export_id: str | None = None,
    max_rows: int = DEFAULT_DATA_ROWS,
) -> None:
    """Write ``df`` as single-sheet workbooks to ``folder/EXPORT_ID``, with the column names as headers.

    The subfolder is committed with a single rename, so a failed run publishes nothing. ``append`` replaces only an
    export with the same ID, which defaults to a digest of the rows, so repeated calls are idempotent. ``overwrite``
    replaces the whole folder. Replaced data is retained in ``_replaced``.
    """
    validate_export_id(export_id)
    with publishing() as publication:
        export = publication.stage_part(Location(df.sparkSession, folder), mode)
        summary = stage_workbooks(df, export.staged, max_rows=max_rows)
        export.name(export_id or default_export_id(summary.digest))


def validate_export_id(export_id: str | None) -> None:
    """Raise ``ValueError`` if the export ID is not a valid, non-hidden subfolder name."""
    if export_id is not None and not re.fullmatch(r"[^\W_][\w-]*", export_id):
        raise ValueError(
            f"An export id is a letter or digit followed by those, '_' or '-', not {export_id!r}."
        )


def default_export_id(digest: int) -> str:
    return f"export-{digest % pack.HASH_MODULUS:016x}"


def stage_workbooks(
    df: DataFrame,
    staging_dir: Location,
    *,
    max_rows: int = DEFAULT_DATA_ROWS,
    extra_headers: Sequence[str] = (),
) -> WriteSummary:
    """Write one or more workbooks per partition to ``staging_dir``, or a header-only workbook if ``df`` is empty."""
    if not 0 < max_rows <= MAX_DATA_ROWS:
        raise ValueError(
            f"A sheet holds 1 to {MAX_DATA_ROWS} data rows, not {max_rows}."
        )
    headers, row_xml = build_headers_and_row_xml(df.schema, extra_headers)
    writer = pack.WorkbookWriter(str(staging_dir), headers, max_rows)
    summary = _pack(df.select(F.lit(""), row_xml), writer)
    return (
        summary
        if summary.n_files
        else summary._replace(n_files=1, checksum=writer.pack("")[1])
    )


def stage_subfolders(
    df: DataFrame, staging_dir: Location, subfolders_df: DataFrame
) -> None:
    """Write workbooks partitioned by the single column of ``subfolders_df``, creating every subfolder it lists."""
    (partition_col,) = subfolders_df.columns
    headers, row_xml = build_headers_and_row_xml(df.drop(partition_col).schema)
    writer = pack.WorkbookWriter(str(staging_dir), headers, DEFAULT_DATA_ROWS)
    _pack(
        df.sortWithinPartitions(partition_col).select(partition_col, row_xml),
        writer,
        subfolders_df,
    )


def stage_sheets(
    df: DataFrame, staging_dir: Location, subfolder: Column, row_xml: Column
) -> None:
    """Write exactly one workbook per subfolder. Its rows must be contiguous within one partition, header row first."""
    _pack(
        df.select(subfolder, row_xml),
        pack.WorkbookWriter(
            str(staging_dir), None, MAX_DATA_ROWS + 1, max_bytes=float("inf")
        ),
    )


def _pack(
    xml_df: DataFrame,
    writer: pack.WorkbookWriter,
    subfolders_df: DataFrame | None = None,
) -> WriteSummary:
    """Write (subfolder, XML) rows to workbooks on the executors.

    Spark commits a manifest of files from successful task attempts. Orphan files from failed attempts are deleted.
    """
    spark = xml_df.sparkSession
    limit_arrow_batch_size(spark)

    def write_files(df: DataFrame) -> tuple[DataFrame, dict]:
        hashed_df = df.toDF("subfolder", "xml").withColumn(
            "hash", F.xxhash64(F.lit(str(writer.headers)), "xml")
        )
        reports_df = hashed_df.mapInArrow(writer.pack_partition, _FILE_REPORT_SCHEMA)
        sum_exprs = {
            name: sum_or_zero(F.col(name).cast("decimal(38)"))
            for name in ("size", "hash", "crc")
        }
        return materialize_with_metrics(reports_df, files=F.count("*"), **sum_exprs)

    staging_dir = Location(spark, writer.folder).make_folder()
    manifest_df, metrics = write_files(xml_df)
    if subfolders_df is not None:
        empty_subfolders_df = (
            subfolders_df.toDF("subfolder")
            .distinct()
            .join(manifest_df, "subfolder", "left_anti")
        )
        header_only_df, extra_metrics = write_files(
            empty_subfolders_df.withColumn("xml", F.lit(None).cast("string"))
        )
        manifest_df, metrics["files"] = (
            manifest_df.union(header_only_df),
            metrics["files"] + extra_metrics["files"],
        )
    if staging_dir.count_files("*.xlsx") != metrics["files"]:
        orphan_files_df = materialize(
            list_uploads(spark, str(staging_dir)).join(
                manifest_df, "file_name", "left_anti"
            )
        )
        orphan_files_df.mapInArrow(writer.discard, orphan_files_df.schema).write.save(
            format="noop", mode="append"
        )
    return WriteSummary(
        metrics["files"],
        int(metrics["size"]),
        int(metrics["hash"]),
        int(metrics["crc"]),
    )
