"""Join and partitioning utilities for handling data skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from vouchbook.functions.columns import all_of, column_named, unique_column_name
from vouchbook.workspace import checkpoint, materialize_with_metrics

SLICE = "_slice"
HOT_KEY_ROWS_SETTING = "spark.vouchbook.hotKeyRows"

_DEFAULT_HOT_KEY_ROWS = 100_000
_SAMPLED_ROWS_PER_HOT_KEY = 100
_TILE_ROWS = 256


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with one row per key. Null keys never match.

    Adaptive query execution (AQE) splits skewed partitions, but only if both join inputs come directly from a
    shuffle and nothing downstream relies on the join's partitioning. A plain equi-join breaks that whenever the
    lookup table was just aggregated by the join key, or the result is about to be. Null-safe equality uses a different
    partitioning, so the split always applies. Spark still broadcasts the lookup table if its measured size is small.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    aliases = {key: unique_column_name(df, f"lookup_{key}_") for key in join_keys}
    aliased_df = lookup_df.where(
        all_of(F.col(key).isNotNull() for key in join_keys)
    ).withColumnsRenamed(aliases)
    join_condition = all_of(
        _build_join_condition(df, key, F.col(alias), keeps_nulls=how == "left")
        for key, alias in aliases.items()
    )
    return df.join(aliased_df, join_condition, how).drop(*aliases.values())


def _build_join_condition(
    df: DataFrame, key: str, right_key: Column, keeps_nulls: bool
) -> Column:
    """Build the condition for one join key. Null is often a hot key, so retained long and string nulls are salted."""
    left_key = F.col(key)
    key_type = df.schema[key].dataType
    if keeps_nulls and isinstance(key_type, (LongType, StringType)):
        salt = F.xxhash64(
            *(column_named(name) for name, dtype in df.dtypes if "map<" not in dtype)
        )
        return left_key.isNotNull() & F.coalesce(
            left_key, salt.cast(key_type)
        ).eqNullSafe(right_key)
    return left_key.isNotNull() & left_key.eqNullSafe(right_key)


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count at which a key is considered too large for a single task."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))


def find_hot_keys(df: DataFrame, key: Column | str) -> DataFrame:
    """Return a single-column DataFrame of non-null hot keys, estimated from a sample.

    The estimate only routes rows between two exact methods, so sampling error does not affect correctness.
    """
    threshold = get_hot_key_threshold(df.sparkSession)
    sampled_threshold = min(threshold, _SAMPLED_ROWS_PER_HOT_KEY)
    key_counts_df = (
        df.sample(fraction=sampled_threshold / threshold, seed=0)
        .groupBy(key)
        .count()
        .toDF("key", "count")
    )
    return _materialize_or_empty(
        key_counts_df.where(
            F.col("key").isNotNull() & (F.col("count") >= sampled_threshold)
        ).drop("count")
    )


def tiled_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames, salting both sides to spread large many-to-many keys across tasks.

    AQE detects skew by input size, so it misses a few thousand rows that produce millions of pairs. Each side of
    such a key is hashed into salt buckets, and every pair of buckets forms a tile with its own join key.
    """
    tagged_keys_df = left_df.select(*join_keys, F.lit(True).alias("_is_left")).union(
        right_df.select(*join_keys, F.lit(False))
    )
    side_filters = {"_left": F.col("_is_left"), "_right": ~F.col("_is_left")}
    bucket_counts = (
        F.ceil(F.count_if(side_filters[side]) / _TILE_ROWS).alias(side)
        for side in side_filters
    )
    skewed_keys_df = _materialize_or_empty(
        tagged_keys_df.groupBy(*join_keys)
        .agg(*bucket_counts)
        .where(F.col("_left") * F.col("_right") > 1)
    )
    # Use an explicit partition count, otherwise AQE would coalesce the small input back into a few tasks.
    n_partitions = int(left_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def salt_and_replicate(
        df: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        row_hash = F.xxhash64(*map(column_named, df.columns))
        return (
            lookup_join(df, skewed_keys_df, join_keys)
            .withColumn(salt_col, F.pmod(row_hash, F.coalesce(salt_col, F.lit(1))))
            .withColumn(
                other_salt_col,
                F.explode(
                    F.sequence(F.lit(0), F.coalesce(other_salt_col, F.lit(1)) - 1)
                ),
            )
            .repartition(n_partitions, *join_keys, *side_filters)
        )

    return (
        salt_and_replicate(left_df, "_left", "_right")
        .join(
            salt_and_replicate(right_df, "_right", "_left"), [*join_keys, *side_filters]
        )
        .drop(*side_filters)
    )


def _materialize_or_empty(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame. If it is empty, apply ``limit(0)`` so the optimizer can eliminate joins against it."""
    materialized_df, metrics = materialize_with_metrics(df, count=F.count("*"))
    return materialized_df if metrics["count"] else materialized_df.limit(0)


def range_partition_and_sort(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Sort rows into evenly sized range partitions (slices) and store the partition ID in the ``SLICE`` column.

    Range boundaries are sampled, so the result is checkpointed: every later pass must see the same boundaries.
    """
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    return checkpoint(sorted_df.withColumn(SLICE, F.spark_partition_id()))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition scanned input so expensive processing uses every core. No-op if it already has enough partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
