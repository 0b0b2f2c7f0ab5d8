"""Deduplicate versioned records regardless of arrival order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def get_latest_versions(
    df: DataFrame, key: str | list[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest version for each key. Null versions are treated as oldest.

    Spark applies the limit within each task before the shuffle, so a frequently updated key does not cause skew.
    """
    row_number = F.row_number().over(
        Window.partitionBy(key).orderBy(*map(F.desc, version_cols))
    )
    return df.withColumn("_age", row_number).where(F.col("_age") == 1).drop("_age")


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key, assuming rows that share a key are identical. Cheaper than ``distinct`` for wide rows."""
    return get_latest_versions(df, key, [key])


def get_newer_versions(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    key: str,
    version_cols: Sequence[str],
) -> DataFrame:
    """Return the latest incoming row for each key, unless the same or a newer version already exists."""
    existing_versions_df = existing_df.select(
        F.col(key).alias("_key"), F.struct(*version_cols).alias("_version")
    )
    is_outdated = (F.col(key) == F.col("_key")) & (
        F.struct(*version_cols) <= F.col("_version")
    )
    return get_latest_versions(incoming_df, key, version_cols).join(
        existing_versions_df, is_outdated, "left_anti"
    )
