"""Counting and ranking operators that avoid a single-partition global sort."""

from __future__ import annotations

from collections.abc import Collection, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vouchbook.functions.columns import column_named, explode_rows
from vouchbook.operators.filters import filter_in
from vouchbook.operators.skew import SLICE, range_partition_and_sort
from vouchbook.schema import COUNT, REFERRER

POSITION = "place"


def count_by(
    df: DataFrame, key: str = REFERRER, *, within: Sequence[str] = (), name: str = COUNT
) -> DataFrame:
    """Count rows per non-null key, including duplicates, optionally within groups."""
    key_col = column_named(key)
    return (
        df.where(key_col.isNotNull())
        .groupBy(*within, key_col)
        .agg(F.count("*").alias(name))
    )


def count_distribution(counts_df: DataFrame) -> DataFrame:
    """Return the number of referrers per distinct referral count. These counts are the count filter's options."""
    return counts_df.groupBy(COUNT).agg(F.count("*").alias("n_referrers"))


def rank_referrers(
    counts_df: DataFrame,
    selected_counts: Collection[int] = (),
    limit: int | None = None,
) -> DataFrame:
    """Rank referrers with the selected counts and order them by ``place``: count descending, then name."""
    filtered_df = filter_in(counts_df, COUNT, selected_counts)
    return with_global_position(
        filtered_df
        if limit is None
        else filtered_df.orderBy(*_ranking_order()).limit(limit)
    )


def with_global_position(counts_df: DataFrame, tie_break: str = REFERRER) -> DataFrame:
    """Add a 1-based global position to each referrer and return the rows in that order.

    A row's position is its position within its sorted partition plus the sizes of all preceding partitions. Only those
    sizes, one number per partition, are collected to the driver.
    """
    sorted_df = range_partition_and_sort(counts_df, *_ranking_order(tie_break))
    partition_sizes = dict(sorted_df.groupBy(SLICE).count().collect())
    offsets = np.cumsum(
        [
            1,
            *(
                partition_sizes.get(i, 0)
                for i in range(max(partition_sizes, default=0))
            ),
        ]
    )
    return sorted_df.select(
        *counts_df.columns,
        (F.lit(offsets)[F.col(SLICE)] + _row_index_in_partition()).alias(POSITION),
    )


def with_group_position(counts_df: DataFrame, group_col: str) -> DataFrame:
    """Add each referrer's 1-based position within its non-null group. Scales with both group size and group count."""
    indexed_df = range_partition_and_sort(
        counts_df, group_col, *_ranking_order()
    ).withColumn("_position", _row_index_in_partition())
    cumulative_rows = F.sum("rows").over(Window.partitionBy(group_col).orderBy(SLICE))
    offsets_df = (
        indexed_df.groupBy(SLICE, group_col)
        .agg(F.count("*").alias("rows"), F.max("_position").alias("last"))
        .select(SLICE, group_col, (cumulative_rows - F.col("last")).alias("_offset"))
    )
    position = F.col("_offset") + F.col("_position")
    return indexed_df.join(offsets_df, [SLICE, group_col]).select(
        *counts_df.columns, position.alias(POSITION)
    )


def top_n_per_group(counts_df: DataFrame, within: str, n: int) -> DataFrame:
    """Return the top ``n`` referrers per group. For ``n`` up to 1,000, Spark applies the limit before the shuffle."""
    position = F.row_number().over(
        Window.partitionBy(within).orderBy(*_ranking_order())
    )
    return (
        counts_df.withColumn(POSITION, position)
        .where(F.col(POSITION) <= n)
        .withColumn(POSITION, F.col(POSITION).cast("bigint"))
    )


def with_competition_ranks(counts_df: DataFrame, **count_columns: str) -> DataFrame:
    """Add a rank for each ``rank=count_column``: 1 plus the number of rows with a higher count, or null for a count of 0.

    Ranks are computed per distinct count. Counts that sum to N have fewer than sqrt(2N) distinct values, which bounds
    both the window and the broadcast: about a million rows in the worst case for a trillion referrals.
    """
    rank_window = Window.partitionBy("name").orderBy(F.desc("value"))
    ranks_df = (
        counts_df.select(
            explode_rows(
                {"name": name, "value": F.col(column)}
                for name, column in count_columns.items()
            )
        )
        .where(F.col("value") > 0)
        .groupBy("name", "value")
        .count()
        .withColumn("rank", F.sum("count").over(rank_window) - F.col("count") + 1)
    )
    ranked_df = counts_df
    for name, column in count_columns.items():
        lookup_df = ranks_df.where(F.col("name") == name).select(
            F.col("value").alias(column), F.col("rank").alias(name)
        )
        ranked_df = ranked_df.join(F.broadcast(lookup_df), column, "left")
    return ranked_df.select(*counts_df.columns, *count_columns)


def _row_index_in_partition() -> Column:
    """Return the 0-based row index within a partition, from the lower 33 bits of ``monotonically_increasing_id``."""
    return F.monotonically_increasing_id().bitwiseAND(2**33 - 1)


def _ranking_order(tie_break: str = REFERRER) -> list[Column]:
    return [F.desc(COUNT), F.asc(tie_break)]
