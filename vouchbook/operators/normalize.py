"""Normalize a raw referral sheet: parse dates, cast identifiers to strings and quarantine rows with malformed dates."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    TimestampNTZType,
    TimestampType,
)

from vouchbook.functions.columns import column_named, prevent_inlining
from vouchbook.functions.dates import is_malformed, parse_date_text, repair_date_text
from vouchbook.functions.identifiers import number_as_text
from vouchbook.schema import (
    CREATED,
    DATE_COLUMNS,
    ID_COLUMNS,
    INSTALLED,
    REFERRAL_ID,
    normalize_sheet_columns,
)
from vouchbook.sources.files import Location
from vouchbook.sources.publishing import publishing
from vouchbook.workspace import materialize_with_metrics, new_scratch_path

MALFORMED_FLAGS = {CREATED: "created_malformed", INSTALLED: "installed_malformed"}
QUARANTINE_REASON = "quarantine_reason"

QuarantineOption = Location | str | bool

_TIME_TYPES = (DateType, TimestampType, TimestampNTZType)

_log = logging.getLogger(__name__)


class MalformedDateError(ValueError):
    """Raised in strict mode when a non-blank string cannot be parsed as a date."""


def parse_dates(df: DataFrame, *, strict: bool = False) -> DataFrame:
    """Parse both date columns as timestamps (null if blank or malformed) and add a malformed flag for each.

    With ``strict``, any malformed value raises ``MalformedDateError`` immediately.
    """
    if strict:
        require_no_malformed(get_malformed_rows(df))
    flags = {
        flag: _is_malformed(df, column) for column, flag in MALFORMED_FLAGS.items()
    }
    timestamps = {column: F.col(_parsed_column_name(column)) for column in DATE_COLUMNS}
    return (
        with_parsed_dates(df)
        .withColumns(flags | timestamps)
        .drop(*map(_parsed_column_name, DATE_COLUMNS))
    )


def with_parsed_dates(df: DataFrame) -> DataFrame:
    """Add a parsed timestamp column for each date column. If persisted, this module reuses them without reparsing."""
    for column in DATE_COLUMNS:
        if _parsed_column_name(column) not in df.columns:
            df = _with_timestamp(df, column, _parsed_column_name(column))
    return df


def repair_dates(df: DataFrame) -> DataFrame:
    """Standardize date strings that use an alternative format; see ``repair_date_text``."""
    text_cols = (
        column for column in DATE_COLUMNS if not _has_temporal_type(df, column)
    )
    return df.withColumns(
        {column: repair_date_text(F.col(column).cast("string")) for column in text_cols}
    )


def has_malformed_date() -> Column:
    """Return a predicate for rows where ``parse_dates`` flagged either date as malformed."""
    return F.col(MALFORMED_FLAGS[CREATED]) | F.col(MALFORMED_FLAGS[INSTALLED])


def ids_to_string(
    df: DataFrame, columns: Sequence[str] = ID_COLUMNS, *, legacy: bool = False
) -> DataFrame:
    """Convert identifier columns to strings; see ``format_id``."""
    return df.withColumns(
        {column: format_id(df, column, legacy=legacy) for column in columns}
    )


def format_id(df: DataFrame, column: str, *, legacy: bool = False) -> Column:
    """Format an ID as a string. ``legacy`` matches older exports, with ``.0`` on whole floats and ``nan`` for null."""
    if isinstance(df.schema[column].dataType, (DoubleType, FloatType)):
        number = F.col(column).cast("double")
        text = number_as_text(number)
        if legacy:
            text = F.concat(text, F.when(number == F.rint(number), ".0").otherwise(""))
    else:
        text = F.col(column).cast("string")
    return F.coalesce(text, F.lit("nan")) if legacy else text


def to_timestamp_column(df: DataFrame, column: str) -> Column:
    """Return a date column as a timestamp, parsing strings and casting date or timestamp types directly."""
    if _has_temporal_type(df, column):
        return F.col(column).cast("timestamp_ntz")
    return parse_date_text(F.col(column).cast("string"))


def normalize(df: DataFrame) -> DataFrame:
    """The rows without a malformed date, with typed dates and identifiers as text. Other columns pass through."""
    return ids_to_string(
        parse_dates(df).where(~has_malformed_date()).drop(*MALFORMED_FLAGS.values())
    )


def get_malformed_rows(df: DataFrame) -> DataFrame:
    """Return the raw rows that ``normalize`` drops, with a quarantine reason."""
    reasons = [
        F.when(_is_malformed(df, column), f"malformed date in {column}")
        for column in DATE_COLUMNS
    ]
    return (
        with_parsed_dates(df)
        .where(_is_malformed(df, CREATED) | _is_malformed(df, INSTALLED))
        .withColumn(QUARANTINE_REASON, F.concat_ws("; ", *reasons))
        .drop(*map(_parsed_column_name, DATE_COLUMNS))
    )


def prepare_quarantine_rows(df: DataFrame) -> DataFrame:
    """Return the malformed rows, rebalanced to avoid writing one small file per input partition."""
    return get_malformed_rows(df).hint("rebalance")


def with_quarantine_record(df: DataFrame, record_col: str) -> DataFrame:
    """Parse dates so ``normalize`` keeps every row. ``record_col`` holds the raw row if malformed, otherwise null."""
    is_rejected = _is_malformed(df, CREATED) | _is_malformed(df, INSTALLED)
    raw_record = F.when(is_rejected, F.struct(*map(column_named, df.columns)))
    timestamps = {column: F.col(_parsed_column_name(column)) for column in DATE_COLUMNS}
    return with_parsed_dates(df).withColumns({record_col: raw_record} | timestamps)


def require_no_malformed(malformed_df: DataFrame) -> None:
    """Raise ``MalformedDateError`` with an example if ``get_malformed_rows`` returned any rows."""
    example = malformed_df.select(QUARANTINE_REASON, *DATE_COLUMNS).first()
    if example:
        values = ", ".join(f"{column}={example[column]!r}" for column in DATE_COLUMNS)
        raise MalformedDateError(f"{example[QUARANTINE_REASON]} ({values})")


def admit(
    raw_df: DataFrame, *, quarantine: QuarantineOption = True, strict: bool = False
) -> DataFrame:
    """The gate in front of every report: check the columns, deal with malformed dates and normalize the rest.

    Malformed rows are written to a Parquet table, and a warning says how many. A path as ``quarantine`` is published
    there in place of an earlier run's, a ``Location`` is one that the caller has staged, and by default the table goes
    to the shared folder. Only ``False`` drops them without a record. With ``strict`` they stop the job.
    """
    df = normalize_sheet_columns(raw_df)
    spark = raw_df.sparkSession
    malformed_df = prepare_quarantine_rows(df)
    if quarantine is not False:
        path = (
            new_scratch_path(spark, "quarantine")
            if quarantine in (True, None)
            else quarantine
        )
        with publishing() as publication:
            staged = (
                path
                if isinstance(path, Location)
                else publication.stage(Location(spark, path))
            )
            _, metrics = materialize_with_metrics(
                malformed_df, str(staged), count=F.count("*")
            )
        if metrics["count"]:
            destination = "this run's quarantine" if staged is path else path
            _log.warning(
                "%d rows with a malformed date were set aside in %s",
                metrics["count"],
                destination,
            )
        strict = strict and metrics["count"] > 0
    if strict:
        require_no_malformed(malformed_df)
    return normalize(df)


def filter_dated_rows(df: DataFrame) -> DataFrame:
    """Parse the creation time and keep rows where it is valid. No other column is modified or validated."""
    return _with_timestamp(df, CREATED, CREATED).where(F.col(CREATED).isNotNull())


def select_distinct_referrals(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``referral_id`` and the given columns, deduplicated to one row per referral.

    Rows that share an ID are exact duplicates, so they are combined map-side and only the selected columns are shuffled.
    """
    return df.select(REFERRAL_ID, *columns).distinct()


def _parsed_column_name(column: str) -> str:
    return f"_parsed_{column}"


def _has_temporal_type(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, _TIME_TYPES)


def _is_malformed(df: DataFrame, column: str) -> Column:
    """Return a malformed-date predicate. It is constant false for temporal types, so stored tables need no scan."""
    if _has_temporal_type(df, column):
        return F.lit(False)
    return is_malformed(
        F.col(column).cast("string"), F.col(_parsed_column_name(column))
    )


def _with_timestamp(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Add a timestamp column. Strings are parsed once per row; temporal types use a cast to keep predicate pushdown."""
    timestamp = to_timestamp_column(df, column)
    return df.withColumn(
        output_col,
        timestamp if _has_temporal_type(df, column) else prevent_inlining(timestamp),
    )
