"""Helpers for running NumPy code over text inside Spark tasks, in batches of bounded byte size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vouchbook.llm.columns import text_or_empty, with_fields
from vouchbook.llm.ragged import slices_by_size
from vouchbook.workspace import limit_arrow_batch_size

DEFAULT_SLICE_BYTES = 2**20

_ARRAY_CHUNK_SIZE = 8192
_TASKS_PER_SUBTOTAL = 1024

Columns = Sequence[np.ndarray | pa.Array | list]


def add_text_features(
    docs: DataFrame,
    feature_fn: Callable[[pa.Array], Columns],
    schema: str,
    slice_bytes: int = DEFAULT_SLICE_BYTES,
) -> DataFrame:
    """Add the columns that ``feature_fn`` computes from an array of texts. Only the text column is sent to Python."""

    def compute_features(texts: pa.Array) -> Iterator[Columns]:
        return (
            feature_fn(texts[row_slice])
            for row_slice in _slice_by_bytes(texts, slice_bytes)
        )

    return with_fields(
        docs, arrow_struct(docs.sparkSession, text_or_empty(), compute_features, schema)
    )


def arrow_struct(
    spark: SparkSession,
    value: Column,
    compute: Callable[[pa.Array], Iterable[Columns]],
    schema: str,
) -> Column:
    """Map ``value`` to a struct with an Arrow UDF. ``compute`` yields each batch's fields in consecutive chunks."""
    limit_arrow_batch_size(spark)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for columns in compute(batch):
                yield pa.record_batch(
                    list(columns), schema=arrow_schema
                ).to_struct_array()

    # Marked nondeterministic only to stop Spark from evaluating the UDF again for a filter on its result.
    return F.arrow_udf(run, spark_schema).asNondeterministic()(value)


def map_batches(
    df: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Map each partition to any number of output rows, which ``compute`` yields as lists of columns."""
    limit_arrow_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(list(columns), schema=arrow_schema)
            for columns in compute(batches)
        )

    return df.mapInArrow(run, spark_schema)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = DEFAULT_SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``slice_bytes`` of ``text`` each. Individual texts are never split."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in _slice_by_bytes(batch["text"], slice_bytes)
    )


def sum_over_partitions(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    shape: int | tuple[int, ...],
    dtype: type = np.float64,
) -> np.ndarray:
    """Sum the arrays that ``partition_fn`` yields across all partitions, or return zeros if there are none.

    Each task computes a partial sum. A two-shuffle tree aggregation then merges these chunk by chunk in deterministic
    order, so no executor receives more than about a thousand chunks at once and only the final sum is collected.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        total = np.zeros(shape, dtype)
        for array in partition_fn(batches):
            total += array
        flat = total.ravel()
        partition_id = TaskContext.get().partitionId()
        starts = [
            start
            for start in range(0, flat.size, _ARRAY_CHUNK_SIZE)
            if flat[start:][:_ARRAY_CHUNK_SIZE].any()
        ]
        yield [partition_id] * len(starts), starts, [
            flat[start:][:_ARRAY_CHUNK_SIZE].tobytes() for start in starts
        ]

    def sum_chunks(group: pa.Table) -> pa.Table:
        group = group.sort_by("task")
        total = sum(
            np.frombuffer(chunk.as_buffer(), dtype) for chunk in group["numbers"]
        )
        return group.slice(0, 1).set_column(
            2, "numbers", pa.array([total.tobytes()], group["numbers"].type)
        )

    schema = "task int, start bigint, numbers binary"
    partial_sums = map_batches(df, sum_partition, schema)
    subtotals = partial_sums.groupBy(
        F.floor(F.col("task") / _TASKS_PER_SUBTOTAL), "start"
    ).applyInArrow(sum_chunks, schema)
    result = np.zeros(shape, dtype)
    for _, start, chunk in (
        subtotals.groupBy("start").applyInArrow(sum_chunks, schema).collect()
    ):
        result.reshape(-1)[start : start + _ARRAY_CHUNK_SIZE] = np.frombuffer(
            chunk, dtype
        )
    return result


def _slice_by_bytes(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    return slices_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), slice_bytes)
