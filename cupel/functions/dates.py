"""Timestamp parsing and calendar period formatting.

Timestamps are ``timestamp_ntz`` values: they preserve the source's wall-clock time regardless of
the session time zone.
"""

from collections.abc import Sequence
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

from cupel.functions.text import anchor_padded_pattern, anchor_pattern


class DateFormat(NamedTuple):
    """A date format, defined by a regex and a one-letter code for each capture group.

    The codes are ``y`` for year, ``m`` for month, ``d`` for day and ``t`` for an ISO time.
    """

    pattern: str
    groups: str


_YEAR = "((?!0000)[0-9]{4})"
_TWO_DIGITS = "([0-9]{2})"
_ONE_OR_TWO = "([0-9]{1,2})"
_ISO_DAY = f"{_YEAR}-{_TWO_DIGITS}-{_TWO_DIGITS}"
_ISO = DateFormat(_ISO_DAY + "([ T][0-9]{2}:[0-9]{2}:[0-9]{2}Z?)?", "ymdt")

MONTH_FIRST = DateFormat(f"{_ONE_OR_TWO}/{_ONE_OR_TWO}/{_YEAR}", "mdy")
DAY_FIRST = DateFormat(f"{_ONE_OR_TWO}[/.]{_ONE_OR_TWO}[/.]{_YEAR}", "dmy")
YEAR_FIRST = DateFormat(f"{_YEAR}/{_ONE_OR_TWO}/{_ONE_OR_TWO}", "ymd")
COMPACT = DateFormat(f"{_YEAR}{_TWO_DIGITS}{_TWO_DIGITS}", "ymd")
DEFAULT_DATE_FORMATS = (MONTH_FIRST, YEAR_FIRST, COMPACT)

PERIOD_FORMATS = {
    "day": "yyyy-MM-dd",
    "month": "yyyy-MM",
    "quarter": "yyyy'Q'Q",
    "year": "yyyy",
}
REPORT_GRAINS = ("month", "quarter", "year")


def parse_moment(
    text: Column, layouts: Sequence[DateFormat] = DEFAULT_DATE_FORMATS
) -> Column:
    """Parse an ISO date with an optional time, or a date in one of ``layouts``, as a timestamp.

    The format is detected per value. Unrecognised formats and invalid dates or times return null.
    """
    formats = [_ISO, *layouts]
    combined_pattern = anchor_padded_pattern("|".join(fmt.pattern for fmt in formats))
    groups = list(enumerate("".join(fmt.groups for fmt in formats), start=1))
    # Capture groups of unmatched formats are empty, so each date part can reference all of them.
    group_refs = {
        part: "".join(f"${n}" for n, code in groups if code == part) for part in "ymdt"
    }
    reformatted = F.regexp_replace(
        text, combined_pattern, "{y}-{m}-{d}{t}".format(**group_refs)
    )
    iso_text = F.when(text.rlike(anchor_pattern(_ISO.pattern)), text).when(
        text.rlike(combined_pattern), reformatted
    )
    return iso_text.try_cast("timestamp_ntz")


def as_timestamp(
    value: Column,
    data_type: DataType,
    layouts: Sequence[DateFormat] = DEFAULT_DATE_FORMATS,
) -> Column:
    """Convert any column to ``timestamp_ntz``. Dates and timestamps are cast without parsing."""
    if isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        return value.cast("timestamp_ntz")
    return parse_moment(value.cast("string"), layouts)


def leading_day(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` prefix as a date, or return null if there is none."""
    return F.regexp_substr(text, F.lit(rf"\A{_ISO_DAY}")).try_cast("date")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, truncated to seconds."""
    return datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Aware datetimes convert to UTC; naive ones stay as is."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def format_batch_time(timestamp: Column) -> Column:
    """A moment in whole seconds, written like ``2026-01-01T00:00:00Z``; it sorts by time."""
    return F.regexp_replace(timestamp.cast("string"), r"\A(\S+) (.{8}).*", "$1T$2Z")


def format_period(date_col: Column, grain: str) -> Column:
    """Format a date as its calendar period, e.g. 2024-05-17, 2024-05, 2024Q2 or 2024."""
    if grain not in PERIOD_FORMATS:
        raise ValueError(f"unknown grain {grain!r}; choose from {list(PERIOD_FORMATS)}")
    return F.date_format(date_col, PERIOD_FORMATS[grain])


def explode_periods(date_col: Column, grains: Sequence[str] = REPORT_GRAINS) -> Column:
    """Explode a date into one row per grain, with ``grain`` and ``period`` columns."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"), format_period(date_col, grain).alias("period")
        )
        for grain in grains
    ]
    return F.inline(F.array(*periods))
