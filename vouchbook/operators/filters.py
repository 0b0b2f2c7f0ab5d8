"""Report filters: a date range and lists of selected values."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchbook.functions.columns import all_of, column_named
from vouchbook.functions.dates import (
    truncate_to_day,
    day_interval,
    midnight_literal,
    truncate_to_month,
)
from vouchbook.schema import CREATED, INSTALL_VALID, SITE_STATE, STATUS

# Metadata key on a stored table's month partition column that names its source timestamp column.
MONTH_SOURCE_KEY = "month_of"


@dataclass(frozen=True)
class Selection:
    """User-selected filters for a report.

    The range runs from 00:00 on ``start`` to 00:00 on ``end``, both inclusive, or through all of ``end`` with
    ``whole_end_day``. An omitted bound defaults to the first or last day with a referral. An empty list disables that
    filter, and ``None`` in a list matches nulls. ``counts`` filters only the ranking, never the detail rows.
    """

    start: date | None = None
    end: date | None = None
    statuses: Collection[Any] = ()
    installs: Collection[Any] = ()
    site_states: Collection[Any] = ()
    counts: Collection[int] = ()
    whole_end_day: bool = False

    @property
    def by_facet(self) -> dict[str, Collection[Any]]:
        """The selected values for each facet column, in the order the filters are applied."""
        return {
            STATUS: self.statuses,
            INSTALL_VALID: self.installs,
            SITE_STATE: self.site_states,
        }

    def in_range(self, referrals: DataFrame) -> Column:
        """Return the date range predicate on creation time, deriving omitted bounds from ``referrals``."""
        return in_date_range(
            referrals, CREATED, self.start, self.end, whole_end_day=self.whole_end_day
        )

    def has_chosen_values(self) -> Column:
        """Return a predicate that combines all three facet filters."""
        return all_of(
            matches_choices(F.col(facet), choices)
            for facet, choices in self.by_facet.items()
        )

    def selects(self, max_timestamp: Column) -> Column:
        """Return the combined date range and facet predicate, given the table's latest creation time."""
        return self.has_chosen_values() & _between(
            F.col(CREATED), self.start, self.end, self.whole_end_day, max_timestamp
        )


def matches_choices(value: Column, choices: Collection[Any] | None) -> Column:
    """Return an exact-match predicate for ``choices``, where ``None`` matches null. With no choices, all rows pass."""
    if isinstance(choices, str):
        raise TypeError(f"Choices must be a list of values, not the text {choices!r}.")
    if not choices:
        return F.lit(True)
    in_choices = value.isin([choice for choice in choices if choice is not None])
    return (
        value.isNull() | in_choices
        if None in choices
        else value.isNotNull() & in_choices
    )


def in_date_range(
    df: DataFrame,
    column: str,
    start: date | None,
    end: date | None,
    *,
    whole_end_day: bool = False,
) -> Column:
    """Return a date range predicate on a timestamp column, with bounds as in ``Selection``. Nulls never match.

    If the table is partitioned by that column's month, month predicates are added to enable partition pruning.
    """
    timestamp = column_named(column)
    conditions = [
        _between(
            timestamp, start, end, whole_end_day, df.select(F.max(timestamp)).scalar()
        )
    ]
    for month in (
        column_named(field.name)
        for field in df.schema
        if field.metadata.get(MONTH_SOURCE_KEY) == column
    ):
        conditions += (
            [month >= truncate_to_month(midnight_literal(start))] if start else []
        )
        conditions += [month <= truncate_to_month(midnight_literal(end))] if end else []
    return all_of(conditions)


def filter_in(df: DataFrame, column: str, choices: Collection[Any] | None) -> DataFrame:
    """Keep rows where ``column`` matches ``choices``; see ``matches_choices``."""
    return df.where(matches_choices(column_named(column), choices))


def filter_date_range(
    df: DataFrame,
    column: str,
    start: date | None = None,
    end: date | None = None,
    *,
    whole_end_day: bool = False,
) -> DataFrame:
    """Keep rows where the timestamp in ``column`` falls within the date range."""
    return df.where(in_date_range(df, column, start, end, whole_end_day=whole_end_day))


def select_referrals(referrals: DataFrame, selection: Selection) -> DataFrame:
    """Return the report's detail rows: normalized referrals that match the date range and all three facet filters."""
    return referrals.where(
        selection.has_chosen_values() & selection.in_range(referrals)
    )


def _between(
    timestamp: Column,
    start: date | None,
    end: date | None,
    whole_end_day: bool,
    max_timestamp: Column,
) -> Column:
    conditions = [timestamp.isNotNull()]
    if start:
        conditions.append(timestamp >= midnight_literal(start))
    if not whole_end_day:
        conditions.append(
            timestamp
            <= (midnight_literal(end) if end else truncate_to_day(max_timestamp))
        )
    elif end:
        conditions.append(timestamp < midnight_literal(end) + day_interval(1))
    return all_of(conditions)
