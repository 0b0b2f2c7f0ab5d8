"""Read a folder of XLSX files as an uploads table: ``workbook_id``, ``file_name``, ``uploaded_at`` and ``file_bytes``.

Spark's built-in file sources silently skip empty files and names that start with ``_`` or ``.``. Users do upload such
files, so upload folders are listed and read directly in Spark tasks instead.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterable, Iterator
from contextlib import suppress
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from vouchbook.sources.files import STAGING_PREFIX, Location
from vouchbook.sources.publishing import REPLACED
from vouchbook.sources.task_files import resolve_file_system
from vouchbook.workspace import materialize

LISTING_COLUMNS = ("file_name", "uploaded_at", "length")

_UPLOAD_COLUMNS = ("workbook_id", "file_name", "uploaded_at", "file_bytes")
_LISTING_SCHEMA = "file_name string, uploaded_at timestamp_ntz, length bigint"
_LISTING_ARROW_TYPE = pa.struct(
    zip(LISTING_COLUMNS, [pa.string(), pa.timestamp("us"), pa.int64()], strict=True)
)
_ENTRIES_PER_BATCH = 10_000
# A task takes a few minutes to parse this much workbook data.
_BYTES_PER_TASK = 64 * 2**20
_SCHEME_AND_HOST = r"^[\w+.-]+:(//[^/]*)?"


def read_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Read all XLSX files under ``folder`` recursively, using each relative path as the ``file_name``.

    ``workbook_id`` is a hash of the name and content, so copying or touching a file does not make it a new upload.
    """
    return load_uploads(materialize(list_uploads(spark, folder)), folder).select(
        *_UPLOAD_COLUMNS
    )


def list_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """List ``file_name``, ``uploaded_at`` and ``length`` for the XLSX files under ``folder`` on each evaluation.

    Each top-level subfolder is scanned by one task. Only the library's staging and ``_replaced`` folders are skipped.
    """
    uri = str(Location(spark, folder))

    def walk(prefix: str, recursive: bool) -> Iterator[tuple]:
        fs, root = resolve_file_system(uri)
        for entry in fs.get_file_info(
            FileSelector(f"{root}/{prefix}", allow_not_found=bool(prefix))
        ):
            path = prefix + entry.base_name
            if entry.type == FileType.File and path.lower().endswith(".xlsx"):
                yield path, entry.mtime_ns // 1000, entry.size
            elif entry.type == FileType.Directory and not re.fullmatch(
                f"{REPLACED}|{STAGING_PREFIX}.*", entry.base_name
            ):
                yield from (
                    walk(f"{path}/", recursive)
                    if recursive
                    else [(f"{path}/", None, None)]
                )

    def expand_folders(
        batches: Iterable[pa.RecordBatch], recursive: bool
    ) -> Iterator[pa.RecordBatch]:
        entries = (
            tuple(entry.values()) for batch in batches for entry in batch.to_pylist()
        )
        expanded = (
            child
            for entry in entries
            for child in (walk(entry[0], recursive) if entry[2] is None else [entry])
        )
        for chunk in itertools.batched(expanded, _ENTRIES_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, _LISTING_ARROW_TYPE))

    root_df = spark.range(0, 1, numPartitions=1).selectExpr(
        "''", "CAST(NULL AS timestamp_ntz)", "bigint(NULL)"
    )
    top_level_df = root_df.toDF(*LISTING_COLUMNS).mapInArrow(
        partial(expand_folders, recursive=False), _LISTING_SCHEMA
    )
    repartitioned_df = top_level_df.repartition(
        spark.sparkContext.defaultParallelism, "file_name"
    )
    return repartitioned_df.mapInArrow(
        partial(expand_folders, recursive=True), _LISTING_SCHEMA
    )


def load_uploads(listing_df: DataFrame, folder: str) -> DataFrame:
    """Load the files in a materialized ``list_uploads`` result, keeping all its columns. Missing files are skipped."""
    spark = listing_df.sparkSession
    uri = str(Location(spark, folder))

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_file_system(uri)
        for batch in batches:
            for index, file_name in enumerate(batch["file_name"].to_pylist()):
                with suppress(FileNotFoundError), fs.open_input_stream(
                    f"{root}/{file_name}"
                ) as file:
                    yield batch.slice(index, 1).append_column(
                        "file_bytes", pa.array([file.readall()], pa.binary())
                    )

    total_bytes = listing_df.agg(F.sum("length")).first()[0] or 0
    n_partitions = max(
        total_bytes // _BYTES_PER_TASK + 1, spark.sparkContext.defaultParallelism
    )
    schema = StructType([*listing_df.schema]).add("file_bytes", BinaryType())
    return _with_workbook_id(
        listing_df.repartition(n_partitions).mapInArrow(read_files, schema)
    )


def read_exported_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Read this library's exports under ``folder`` with Spark's faster ``binaryFile`` source, which never skips them."""
    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter="part-*.xlsx", recursiveFileLookup=True
    )
    root = re.sub(_SCHEME_AND_HOST, "", f"{Location(spark, folder)}/")
    since_epoch = F.expr("INTERVAL 1 MICROSECOND") * F.unix_micros("modificationTime")
    columns = {
        "file_name": F.substr(
            F.regexp_replace("path", _SCHEME_AND_HOST, ""), F.lit(len(root) + 1)
        ),
        "uploaded_at": F.lit("1970-01-01").cast("timestamp_ntz") + since_epoch,
        "file_bytes": F.col("content"),
    }
    return _with_workbook_id(_rebalance_files(files_df).withColumns(columns)).select(
        *_UPLOAD_COLUMNS
    )


def _rebalance_files(df: DataFrame) -> DataFrame:
    """Repartition to avoid skew: Spark bin-packs files by size, so with few partitions one task gets all the largest."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() < 2 * parallelism < len(df.inputFiles())
        else df
    )


def _with_workbook_id(df: DataFrame) -> DataFrame:
    return df.withColumn("workbook_id", F.xxhash64("file_name", "file_bytes"))
