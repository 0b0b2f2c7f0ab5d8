"""Skew-resistant window functions over each key's ordered events."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from vouchbook.operators.skew import (
    SLICE,
    get_hot_key_threshold,
    find_hot_keys,
    lookup_join,
    range_partition_and_sort,
)

# Target number of events per task, as a multiple of the hot key threshold.
_LARGEST_KEYS_PER_TASK = 4


@dataclass(frozen=True)
class SliceableWindowFunction:
    """A window function that can be evaluated per slice (range partition).

    ``over`` evaluates it over an ordered window, ``summarize`` aggregates a slice (given the value and the sort key) into
    the state other slices need, and ``combine`` merges a row's slice-local result with the result from other slices.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def lag_value(value: Column) -> SliceableWindowFunction:
    """Return the previous event's value, or null for the first event. ``value`` must not be null."""
    return SliceableWindowFunction(
        value, lambda v, window: F.lag(v).over(window), F.max_by, F.coalesce
    )


def lead_value(value: Column) -> SliceableWindowFunction:
    """Return the next event's value, or null for the last event. ``value`` must not be null."""
    return SliceableWindowFunction(
        value, lambda v, window: F.lead(v).over(window), F.min_by, F.coalesce
    )


def sum_before(value: Column) -> SliceableWindowFunction:
    """Return the sum over all preceding events, or 0 if there are none."""
    return SliceableWindowFunction(
        value,
        lambda v, window: F.coalesce(
            F.sum(v).over(_preceding_rows_frame(window)), F.lit(0)
        ),
        lambda v, _: F.sum(v),
        lambda local_sum, carry_sum: local_sum + carry_sum,
    )


def max_before(value: Column) -> SliceableWindowFunction:
    """Return the maximum over all preceding events, or null if there are none."""
    return SliceableWindowFunction(
        value,
        lambda v, window: F.max(v).over(_preceding_rows_frame(window)),
        lambda v, _: F.max(v),
        F.greatest,
    )


@dataclass(frozen=True)
class Timelines:
    """Ordered events per key, partitioned for skew-resistant window functions.

    An ordinary (non-hot) key is one window partition. Hot keys are range-partitioned into slices instead: each slice is
    a window partition, and one summary row per slice carries the state from the other slices.

    The partition count for ordinary keys is derived from the event count. AQE would base it on shuffle size, but the
    events take about 20 times that much memory during deduplication and sorting.
    """

    key: str
    order: Sequence[str]
    ordinary: DataFrame
    sliced: DataFrame | None

    @classmethod
    def of(
        cls,
        events_df: DataFrame,
        key: str,
        order: Sequence[str],
        hot_keys_df: DataFrame | None = None,
        n_events: int | None = None,
    ) -> Timelines:
        """Build timelines from events with a non-null ``key``. Duplicates are dropped; ``order`` must break all ties.

        To avoid a scan of the events, callers may pass ``hot_keys_df`` and, as ``n_events``, an upper bound on the
        event count. Both only affect partitioning and cannot change the result.
        """
        hot_keys_df = (
            find_hot_keys(events_df, key) if hot_keys_df is None else hot_keys_df
        ).toDF(key)
        n_partitions = _estimate_num_partitions(
            events_df.sparkSession, events_df.count() if n_events is None else n_events
        )
        ordinary_df = (
            lookup_join(events_df, hot_keys_df, key, "left_anti")
            .repartition(n_partitions, key)
            .distinct()
        )
        sliced_df = (
            None
            if hot_keys_df.isEmpty()
            else range_partition_and_sort(
                lookup_join(events_df, hot_keys_df, key, "left_semi").distinct(),
                key,
                *order,
            )
        )
        return cls(key, order, ordinary_df, sliced_df)

    def look(self, **window_funcs: SliceableWindowFunction) -> Timelines:
        """Add a column for each named window function."""
        window = Window.partitionBy(self.key).orderBy(*self.order)
        ordinary_df = self.ordinary.withColumns(
            {name: func.over(func.value, window) for name, func in window_funcs.items()}
        )
        return replace(
            self,
            ordinary=ordinary_df,
            sliced=(
                None if self.sliced is None else self._look_across_slices(window_funcs)
            ),
        )

    def where(self, condition: Column) -> Timelines:
        """Filter the events. Subsequent window functions see only the matching rows."""
        sliced_df = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, ordinary=self.ordinary.where(condition), sliced=sliced_df)

    def events(self) -> DataFrame:
        """Return all events, including the columns added so far."""
        return (
            self.ordinary
            if self.sliced is None
            else self.ordinary.unionByName(self.sliced.drop(SLICE))
        )

    def _look_across_slices(
        self, window_funcs: dict[str, SliceableWindowFunction]
    ) -> DataFrame:
        carry_cols = {name: f"_carried_{name}" for name in window_funcs}
        cross_slice_window = Window.partitionBy(self.key).orderBy(SLICE)
        slice_window = Window.partitionBy(self.key, SLICE).orderBy(*self.order)
        # Small enough to broadcast: at most one row per slice plus one per hot key.
        summaries_df = (
            self.sliced.groupBy(self.key, SLICE)
            .agg(
                *(
                    func.summarize(func.value, F.struct(*self.order)).alias(name)
                    for name, func in window_funcs.items()
                )
            )
            .withColumns(
                {
                    carry_cols[name]: func.over(F.col(name), cross_slice_window)
                    for name, func in window_funcs.items()
                }
            )
            .drop(*window_funcs)
        )
        result_cols = {
            name: func.combine(
                func.over(func.value, slice_window), F.col(carry_cols[name])
            )
            for name, func in window_funcs.items()
        }
        return (
            self.sliced.join(F.broadcast(summaries_df), [self.key, SLICE])
            .withColumns(result_cols)
            .drop(*carry_cols.values())
        )


def _estimate_num_partitions(spark: SparkSession, n_events: int) -> int:
    events_per_partition = _LARGEST_KEYS_PER_TASK * get_hot_key_threshold(spark)
    return max(
        n_events // events_per_partition + 1, spark.sparkContext.defaultParallelism
    )


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
