"""Parsing and arithmetic for sheet dates. All values are timezone-naive, so the session time zone has no effect."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date format: YYYY-M-D, with optional HH:MM, seconds and fractional seconds. Year 0 is invalid.
DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d?-\d\d?(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)?\z"

# Regex replacements that normalize other formats: D/M/YYYY, YYYY/M/D, and timestamps with a time zone suffix.
_DATE_FORMAT_REWRITES = {
    r"\A(\d\d?)/(\d\d?)/(\d{4})\z": "$3-$2-$1",
    r"\A(\d{4})/(\d\d?)/(\d\d?)\z": "$1-$2-$3",
    r"([ T]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)(?:Z|[+-]\d\d:\d\d)\z": "$1",
}
_SPREADSHEET_EPOCH = date(1899, 12, 30)


def parse_date_text(text: Column) -> Column:
    """Parse a date string to ``timestamp_ntz``, returning null for blank or malformed input.

    The regex check is needed because the cast alone would parse ``44931`` as a year and silently drop UTC offsets.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(DATE_PATTERN), trimmed.try_cast("timestamp_ntz"))


def repair_date_text(text: Column) -> Column:
    """Normalize ``D/M/YYYY``, ``YYYY/M/D`` and five-digit Excel serial dates, and strip time zone suffixes.

    Other input is only trimmed. The result is not validated, so invalid calendar dates remain malformed.
    """
    repaired = trimmed = F.trim(text)
    for pattern, replacement in _DATE_FORMAT_REWRITES.items():
        repaired = F.regexp_replace(repaired, pattern, replacement)
    date_from_serial = F.date_add(
        F.lit(_SPREADSHEET_EPOCH), trimmed.try_cast("int")
    ).cast("string")
    return F.when(trimmed.rlike(r"\A\d{5}\z"), date_from_serial).otherwise(repaired)


def is_malformed(text: Column, parsed: Column) -> Column:
    """Check whether a string failed to parse. Null and blank strings are not considered malformed."""
    return parsed.isNull() & text.isNotNull() & (F.trim(text) != "")


def midnight_literal(day: date) -> Column:
    """Return a ``timestamp_ntz`` literal for 00:00 on the given date."""
    return F.lit(date.isoformat(day)).cast("timestamp_ntz")


def to_calendar_date(timestamp: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return (F.col(timestamp) if isinstance(timestamp, str) else timestamp).cast("date")


def truncate_to_day(timestamp: Column | str) -> Column:
    """Truncate a timestamp to 00:00 on the same date."""
    return to_calendar_date(timestamp).cast("timestamp_ntz")


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(to_calendar_date(timestamp), "month")


def day_interval(n_days: int) -> Column:
    """Return an interval of ``n_days`` 24-hour days."""
    return F.make_dt_interval(F.lit(n_days))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar days from ``start`` to ``end``, ignoring the time of day."""
    return F.datediff(to_calendar_date(end), to_calendar_date(start))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("bigint")
