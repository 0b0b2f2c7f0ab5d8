"""Compact the small files left by many batches into fewer files of a target size."""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchbook.functions.columns import column_named, unique_column_name
from vouchbook.sources.batches import BatchFolder, Table

ROWS_PER_FILE = 1_000_000

Queries = Mapping[Table, Callable[[], DataFrame]]


def compact(
    folder: BatchFolder,
    *tables: Table,
    current: Queries | None = None,
    counted: Mapping[Table, pa.Table] | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Compact each given table that exists, keeping all its rows or only the result of its query in ``current``.

    Compaction commits as a new batch, so an interruption leaves the tables unchanged and earlier batch names are
    retained. Old files are also kept for in-flight readers. Repeating a compaction with no new batches is a no-op.
    ``counted`` supplies precomputed partition values and row counts for a table, to avoid counting it again.
    """
    if rows_per_file < 1:
        raise ValueError(f"A file holds at least one row, not {rows_per_file}.")
    batch_name = f"compaction-{rows_per_file}"
    queries = current or {}
    counts = counted or {}
    if folder.batch_names()[-1:] in ([], [batch_name]):
        return
    with folder.new_batch(batch_name) as batch:
        for table in filter(folder.has_table, (*tables, *queries)):
            df = queries[table]() if table in queries else folder.read(table)
            batch.replace(
                table,
                _repartition_by_output_file(
                    df, table, rows_per_file, counts.get(table)
                ),
                rows_per_file,
            )


def get_partition_file_stats(df: DataFrame, partition_column: str) -> DataFrame:
    """Return ``n_rows``, ``n_files`` and ``max_file_rows`` for each partition of a table read directly from files."""
    files = (
        df.select(partition_column, F.input_file_name().alias("file"))
        .groupBy(partition_column, "file")
        .count()
    )
    return files.groupBy(partition_column).agg(
        F.sum("count").alias("n_rows"),
        F.count("*").alias("n_files"),
        F.max("count").alias("max_file_rows"),
    )


def _repartition_by_output_file(
    df: DataFrame, table: Table, rows_per_file: int, counts: pa.Table | None
) -> DataFrame:
    """Distribute each partition's rows evenly across one task per output file, regardless of partition skew.

    A task that slightly exceeds ``rows_per_file`` writes a second file, so the file count stays below twice the
    minimum. Only the partition sizes are collected and broadcast, one count per month or bucket.
    """
    partition_expr = F.expr(table.partition_by or "'all'")
    plan_col = unique_column_name(df, "plan")
    if counts is None:
        counts = df.groupBy(partition_expr).count().toArrow()
    partition_values, row_counts = counts.columns
    if not len(row_counts):
        return df
    n_files = -(-row_counts.to_numpy() // rows_per_file)
    task_ranges = pa.table(
        {
            "value": partition_values,
            "first": np.cumsum(n_files) - n_files,
            "n_files": n_files,
        }
    )
    plan_df = df.sparkSession.createDataFrame(task_ranges).select(
        F.struct("*").alias(plan_col)
    )
    # Include the source partition ID in the salt, so that duplicate rows from different tasks are spread out too.
    hashable_cols = (
        column_named(name) for name, dtype in df.dtypes if "map<" not in dtype
    )
    salt = F.xxhash64(F.spark_partition_id(), *hashable_cols)
    task_id = (
        F.col(plan_col)["first"] + F.pmod(salt, F.col(plan_col)["n_files"])
    ).cast("int")
    assigned = df.join(
        F.broadcast(plan_df), partition_expr.eqNullSafe(F.col(plan_col)["value"])
    ).withColumn(plan_col, task_id)
    return assigned.repartitionById(int(n_files.sum()), plan_col).drop(plan_col)
