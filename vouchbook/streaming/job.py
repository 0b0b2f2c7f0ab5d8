"""Base class for streaming jobs, managing their output tables, checkpoints and query lifecycle."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from vouchbook.sources.batches import Batch, BatchFolder
from vouchbook.sources.compaction import ROWS_PER_FILE
from vouchbook.workspace import is_local

# State never expires, so keep it off-heap in RocksDB and checkpoint only each batch's changelog.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamingJob(ABC):
    """A job with its tables and checkpoints under ``path``. Restarts resume there without data loss or duplicates."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._tables = BatchFolder(spark, f"{path}/tables")

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available data, then stop."""
        with ExitStack() as stack:
            for query in self._start(streams, stack, availableNow=True):
                query.awaitTermination()

    def start(
        self, *streams: DataFrame, interval: str = "1 minute"
    ) -> list[StreamingQuery]:
        """Process the streams in the background until the returned queries are stopped."""
        with ExitStack() as stack:
            queries = self._start(streams, stack, processingTime=interval)
            stack.pop_all()
            return queries

    @abstractmethod
    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> None:
        """Compact the micro-batch output into fewer files. Run periodically, while the job is stopped."""

    @abstractmethod
    def _writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    def _start(
        self, streams: tuple[DataFrame, ...], stack: ExitStack, **trigger: str | bool
    ) -> list[StreamingQuery]:
        queries = []
        with _use_state_store_defaults(self._spark):
            for name, writer in self._writers(*streams).items():
                query = writer.trigger(**trigger).start(
                    checkpointLocation=f"{self._path}/checkpoints/{name}"
                )
                stack.callback(query.stop)
                queries.append(query)
        return queries

    def _to_files(self, stream_df: DataFrame, table: str) -> DataStreamWriter:
        """Return a writer that appends to a Parquet folder using Spark's exactly-once file sink."""
        return stream_df.writeStream.format("parquet").option(
            "path", f"{self._path}/{table}"
        )

    def _from_files(self, table: str) -> DataFrame:
        return self._spark.read.parquet(f"{self._path}/{table}")

    def _to_tables(
        self, stream_df: DataFrame, write_batch: Callable[[DataFrame, Batch], object]
    ) -> DataStreamWriter:
        """Return a writer that commits each micro-batch's ``write_batch`` output as one table batch, exactly once."""

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_name = f"stream-{batch_id}"
            if batch_name in self._tables.batch_names():
                # A replayed batch must still be evaluated, or Spark will not commit its state.
                batch_df.write.format("noop").mode("append").save()
                return
            with self._tables.new_batch(batch_name) as batch:
                write_batch(batch_df, batch)

        return stream_df.writeStream.foreachBatch(commit_batch)


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. Queries capture their config when they start."""
    defaults = dict(_STATE_STORE_DEFAULTS)
    if is_local(spark):
        # State store partitions are never coalesced, and Spark's default of 200 is far too high for local mode.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with ExitStack() as stack:
        for key, value in defaults.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
                stack.callback(spark.conf.unset, key)
        yield
