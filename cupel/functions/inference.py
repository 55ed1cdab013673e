"""Column type inference over all values, implemented as a mergeable aggregate."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cupel.functions.numbers import DECIMAL_PATTERN, parse_integer, parse_number
from cupel.functions.text import anchor_padded_pattern
from cupel.roles import EMAIL_NAME, PHONE_NAME

_BIGINT, _DOUBLE, _BOOLEAN = 1, 2, 4
_BOOLEAN_PATTERN = anchor_padded_pattern("(?i:true|false)")


def compatible_type_mask(text: Column) -> Column:
    """Return a bitmask of compatible types, or null for null input. Aggregate with ``bit_and``."""
    return (
        F.when(parse_integer(text).isNotNull(), _DOUBLE | _BIGINT)
        .when(text.rlike(anchor_padded_pattern(DECIMAL_PATTERN)), _DOUBLE)
        .when(text.rlike(_BOOLEAN_PATTERN), _BOOLEAN)
        .when(text.isNotNull(), 0)
    )


def inferred_type(column_name: Column, type_mask: Column) -> Column:
    """Return the narrowest compatible type: ``bigint``, ``double``, ``boolean`` or ``string``.

    All-null columns default to double. Phone and email columns stay strings to keep leading zeros.
    """
    return (
        F.when(column_name.isin(PHONE_NAME, EMAIL_NAME), "string")
        .when(type_mask == (_DOUBLE | _BIGINT), "bigint")
        .when(F.coalesce(type_mask, F.lit(_DOUBLE)) == _DOUBLE, "double")
        .when(type_mask == _BOOLEAN, "boolean")
        .otherwise("string")
    )


def parse_as(text: Column, type_name: str) -> Column:
    """Parse text as one of the inferable types. Unparseable values become null."""
    match type_name:
        case "bigint":
            return parse_integer(text)
        case "double":
            return parse_number(text)
        case "boolean":
            return F.when(text.rlike(_BOOLEAN_PATTERN), text.rlike("(?i)true"))
        case "string":
            return text
    raise ValueError(f"cannot read text as {type_name!r}")
