"""Field-level validation. Null and empty values pass; whitespace-only values fail."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cupel.functions.dates import DEFAULT_DATE_FORMATS, DateFormat, parse_moment
from cupel.functions.text import anchor_padded_pattern

# Accepted formats: ten-digit phone numbers (plain, +1-prefixed or hyphenated) and local@domain.tld.
PHONE_PATTERN = r"(\+1)?[0-9]{10}|[0-9]{3}-[0-9]{3}-[0-9]{4}"
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"


def _is_null_or_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit("")) == ""


def is_valid_phone(text: Column) -> Column:
    """Check whether the text is null, empty, or a valid phone number after trimming."""
    return _is_null_or_empty(text) | text.rlike(anchor_padded_pattern(PHONE_PATTERN))


def is_valid_email(text: Column) -> Column:
    """Check whether the text is null, empty, or a valid email address after trimming."""
    return _is_null_or_empty(text) | text.rlike(anchor_padded_pattern(EMAIL_PATTERN))


def is_valid_date(
    text: Column, layouts: Sequence[DateFormat] = DEFAULT_DATE_FORMATS
) -> Column:
    """Check whether the text is null, empty, or a parseable date or timestamp."""
    return _is_null_or_empty(text) | parse_moment(text, layouts).isNotNull()


def is_non_negative(number: Column) -> Column:
    """Check whether the number is null, zero or positive."""
    return F.coalesce(number >= 0, F.lit(True))
