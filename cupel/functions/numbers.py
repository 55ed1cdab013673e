"""Numeric parsing and conversion for columns of any type. Invalid values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DecimalType, NumericType

from cupel.functions.text import anchor_padded_pattern, anchor_pattern

# A plain cast would also accept "5d", "0x1p3", "NaN" and "Infinity".
INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

# Fast path for nearly all numbers: no whitespace to trim, and too short to overflow.
_COMMON_NUMBER_PATTERN = r"-?[0-9]{1,18}(?:\.[0-9]+)?"


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer, ignoring surrounding whitespace."""
    return (
        F.when(text.rlike(anchor_pattern(INTEGER_PATTERN)), text)
        .when(
            text.rlike(anchor_padded_pattern(INTEGER_PATTERN)),
            F.regexp_extract(text, INTEGER_PATTERN, 0),
        )
        .try_cast("bigint")
    )


def parse_number(text: Column) -> Column:
    """Parse a finite double with optional sign and exponent, ignoring surrounding whitespace."""
    number = F.regexp_extract(text, DECIMAL_PATTERN, 0).try_cast("double")
    is_finite = text.rlike(anchor_padded_pattern(DECIMAL_PATTERN)) & (
        F.abs(number) < float("inf")
    )
    fast_path = F.when(
        text.rlike(anchor_pattern(_COMMON_NUMBER_PATTERN)), text.try_cast("double")
    )
    return fast_path.when(is_finite, number)


def nan_to_null(number: Column) -> Column:
    """Cast to double and replace NaN with null."""
    return F.nanvl(number.cast("double"), F.lit(None))


def as_number(value: Column, data_type: DataType) -> Column:
    """Convert any column to double. Decimals keep their type to preserve precision."""
    if isinstance(data_type, DecimalType):
        return value
    if isinstance(data_type, (NumericType, BooleanType)):
        return nan_to_null(value)
    return parse_number(value.cast("string"))


def format_double(number: Column) -> Column:
    """Format a double in shortest round-trip form, e.g. ``12.0``, ``12345678.5`` or ``1e+16``."""
    text = number.cast("string")
    fixed_point = F.regexp_replace(
        text.try_cast("decimal(38,21)").cast("string"), r"(?<=[0-9])0+$", ""
    )
    mantissa = F.substring_index(text, "E", 1)
    exponent = F.substring_index(text, "E", -1)
    scientific = F.format_string(
        "%se%+03d", F.regexp_replace(mantissa, r"\.0$", ""), exponent.try_cast("int")
    )
    use_fixed_point = (F.abs(number) >= 1e-4) & (F.abs(number) < 1e16)
    return (
        F.when(~text.contains("E"), text)
        .when(use_fixed_point, fixed_point)
        .otherwise(scientific)
    )
