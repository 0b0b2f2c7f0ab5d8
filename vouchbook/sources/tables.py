"""Read tables from a data directory, where each is a Parquet file or folder named ``NAME.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MAX_BATCH_BYTES = 64 * 2**30
# By default Spark ignores files over a week older than the newest one, which would skip moved or restored files.
_UNLIMITED_FILE_AGE = "3650000d"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table from a data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from a data directory."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_batch_bytes: int = _MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream a table's existing and new files, processing any backlog in micro-batches of bounded size."""
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema).option(
        "maxFileAge", _UNLIMITED_FILE_AGE
    )
    # A streaming source accepts a folder or a glob, but not a file. The braces form a glob matching a file or a folder.
    return reader.option("maxBytesPerTrigger", max_batch_bytes).parquet(
        f"{data_dir}/{{{name}}}.parquet"
    )


def split_into_arrival_batches(
    df: DataFrame, sequence_col: str, num_batches: int = 2
) -> dict[str, DataFrame]:
    """Split a backlog into named, roughly equal batches by ``sequence_col``, a non-null arrival sequence number."""
    quantiles = F.percentile_approx(
        sequence_col, [batch / num_batches for batch in range(1, num_batches)]
    )
    boundaries = df.select(quantiles).first()[0] or []
    batch_number = sum(
        ((F.col(sequence_col) > boundary).cast("int") for boundary in boundaries),
        F.lit(1),
    )
    return {
        f"{batch}-of-{num_batches}": df.where(batch_number == batch)
        for batch in range(1, num_batches + 1)
    }
