"""Aggregations showing how filters affect a report's row count. Each scans the sheet once."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from itertools import accumulate, compress, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vouchbook.functions.columns import all_of, explode_rows, sum_or_zero
from vouchbook.operators.filters import Selection, matches_choices
from vouchbook.operators.normalize import has_malformed_date, parse_dates
from vouchbook.schema import (
    CATEGORICAL_COLUMNS,
    INSTALL_VALID,
    REFERRER,
    SITE_STATE,
    STATUS,
)

_SUBTOTAL_FLAGS = {
    STATUS: "all_statuses",
    INSTALL_VALID: "all_installs",
    SITE_STATE: "all_states",
}
# All facet subsets (grouping sets), in ``grouping_id`` order.
_FACET_SUBSETS = [
    tuple(compress(CATEGORICAL_COLUMNS, mask))
    for mask in product([True, False], repeat=len(CATEGORICAL_COLUMNS))
]


def filter_funnel(sheet: DataFrame, selection: Selection) -> DataFrame:
    """Count the rows and distinct referrers remaining after each filter stage, returning one row per stage."""
    parsed_df = parse_dates(sheet)
    stage_filters = {
        "all": F.lit(True),
        "validated": ~has_malformed_date(),
        "date_range": _in_range(parsed_df, selection),
        "status": matches_choices(F.col(STATUS), selection.statuses),
        "install": matches_choices(F.col(INSTALL_VALID), selection.installs),
        "site_state": matches_choices(F.col(SITE_STATE), selection.site_states),
        "named": F.col(REFERRER).isNotNull(),
    }
    cumulative_filters = accumulate(stage_filters.values(), operator.and_)
    referrer_counts_df = parsed_df.groupBy(REFERRER).agg(
        *(
            F.count_if(condition).alias(stage)
            for stage, condition in zip(stage_filters, cumulative_filters)
        )
    )
    return referrer_counts_df.select(
        explode_rows(
            {
                "stage_no": stage_no,
                "stage": stage,
                "n_rows": sum_or_zero(stage),
                "n_referrers": F.count(F.when(F.col(stage) > 0, F.col(REFERRER))),
            }
            for stage_no, stage in enumerate(stage_filters)
        )
    )


def facet_counts(sheet: DataFrame, selection: Selection) -> DataFrame:
    """Count the rows for each facet value, applying the date range and the filters on all other facets."""
    parsed_df = parse_dates(sheet)
    facet_filters = {
        facet: matches_choices(F.col(facet), choices)
        for facet, choices in selection.by_facet.items()
    }
    in_range_count = F.count_if(~has_malformed_date() & _in_range(parsed_df, selection))
    facet_rows = explode_rows(
        {
            "facet": facet,
            "facet_value": F.col(facet).cast("string"),
            "n_rows": F.when(
                all_of(
                    facet_filters[other]
                    for other in CATEGORICAL_COLUMNS
                    if other != facet
                ),
                F.col("in_range"),
            ),
            "is_chosen": facet_filters[facet] if choices else False,
        }
        for facet, choices in selection.by_facet.items()
    )
    return (
        parsed_df.groupBy(*CATEGORICAL_COLUMNS)
        .agg(in_range_count.alias("in_range"))
        .select(facet_rows)
        .groupBy("facet", "facet_value")
        .agg(
            sum_or_zero("n_rows").alias("n_rows"),
            F.bool_or("is_chosen").alias("is_chosen"),
        )
    )


def facet_cube(sheet: DataFrame) -> DataFrame:
    """Count rows and distinct referrers per facet combination and subtotal. Flags distinguish subtotals from nulls.

    Within a subtotal, each referrer is counted only in the first combination it appears in. This makes distinct counts
    additive, so the cube's eightfold expansion applies to the combinations rather than to per-referrer rows.
    """
    flag_names = [_first_row_flag_name(subset) for subset in _FACET_SUBSETS]
    return (
        _with_first_row_flags(sheet.groupBy(*CATEGORICAL_COLUMNS, REFERRER).count())
        .groupBy(*CATEGORICAL_COLUMNS)
        .agg(
            F.sum("count").alias("n_rows"),
            *(
                F.count_if(F.col(flag) & F.col(REFERRER).isNotNull()).alias(flag)
                for flag in flag_names
            ),
        )
        .cube(*CATEGORICAL_COLUMNS)
        .agg(
            *(
                (F.grouping(facet) == 1).alias(flag)
                for facet, flag in _SUBTOTAL_FLAGS.items()
            ),
            F.sum("n_rows").alias("n_rows"),
            F.array(*map(F.sum, flag_names))[F.grouping_id()].alias("n_referrers"),
        )
        .select(
            *_SUBTOTAL_FLAGS.values(), *CATEGORICAL_COLUMNS, "n_rows", "n_referrers"
        )
    )


def _with_first_row_flags(combinations_df: DataFrame) -> DataFrame:
    """For each facet subset, flag the first row per referrer and combination of values. Input rows must be distinct.

    Every subset of the three facets is a prefix of one of their rotations, so three sorts within one shuffle cover all
    eight subsets. Each referrer has one row per combination, so high-volume referrers do not skew the window partitions.
    """
    flagged_df = combinations_df.withColumn(
        _first_row_flag_name(CATEGORICAL_COLUMNS), F.lit(True)
    )
    for offset in range(len(CATEGORICAL_COLUMNS)):
        sort_columns = CATEGORICAL_COLUMNS[offset:] + CATEGORICAL_COLUMNS[:offset]
        referrer_window = Window.partitionBy(REFERRER).orderBy(*sort_columns)
        change_flags = (
            ~F.col(facet).eqNullSafe(F.lag(facet).over(referrer_window))
            for facet in sort_columns[:-1]
        )
        first_row_flags = accumulate(
            change_flags,
            operator.or_,
            initial=F.row_number().over(referrer_window) == 1,
        )
        flagged_df = flagged_df.withColumns(
            {
                _first_row_flag_name(sort_columns[:size]): flag
                for size, flag in enumerate(first_row_flags)
            }
        )
    return flagged_df


def _first_row_flag_name(subset: Iterable[str]) -> str:
    return "_".join(["first", *sorted(subset)])


def _in_range(parsed_df: DataFrame, selection: Selection) -> Column:
    return selection.in_range(parsed_df.where(~has_malformed_date()))
