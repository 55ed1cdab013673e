"""Union DataFrames whose columns differ in name, order and type."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from cupel.columns import column

_TEMPORAL_TYPES = (DateType, TimestampType, TimestampNTZType)
_MAX_DECIMAL_DIGITS = 38


def find_common_type(types: Sequence[DataType]) -> DataType:
    """Return a common type, widening to a numeric or timestamp type or falling back to string."""
    non_null_types = [dtype for dtype in types if not isinstance(dtype, NullType)]
    if not non_null_types:
        return StringType()
    if len({dtype.simpleString() for dtype in non_null_types}) == 1:
        return non_null_types[0]
    if all(isinstance(dtype, IntegralType) for dtype in non_null_types):
        return LongType()
    if all(isinstance(dtype, (IntegralType, DecimalType)) for dtype in non_null_types):
        decimal_types = [
            t if isinstance(t, DecimalType) else DecimalType(19, 0)
            for t in non_null_types
        ]
        scale = max(dtype.scale for dtype in decimal_types)
        precision = (
            max(dtype.precision - dtype.scale for dtype in decimal_types) + scale
        )
        return (
            DecimalType(precision, scale)
            if precision <= _MAX_DECIMAL_DIGITS
            else StringType()
        )
    if all(isinstance(dtype, NumericType) for dtype in non_null_types):
        return DoubleType()
    if all(isinstance(dtype, _TEMPORAL_TYPES) for dtype in non_null_types):
        return TimestampNTZType()
    return StringType()


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by case-insensitive column name.

    Columns keep the order and casing of their first occurrence. Missing columns are null-filled.
    """
    fields_by_name: dict[str, list[StructField]] = {}
    for df in dfs:
        for field in df.schema:
            fields_by_name.setdefault(field.name.lower(), []).append(field)
    target = [
        StructField(
            fields[0].name, find_common_type([field.dataType for field in fields])
        )
        for fields in fields_by_name.values()
    ]
    return _union_balanced([_align_to_schema(df, target) for df in dfs])


def _align_to_schema(df: DataFrame, target: Sequence[StructField]) -> DataFrame:
    source_fields = {field.name.lower(): field for field in df.schema}
    exprs = []
    for target_field in target:
        field = source_fields.get(target_field.name.lower())
        expr = F.lit(None) if field is None else column(field.name)
        if (
            field is None
            or field.dataType.simpleString() != target_field.dataType.simpleString()
        ):
            expr = expr.cast(target_field.dataType)
        exprs.append(expr.alias(target_field.name))
    return df.select(exprs)


def _union_balanced(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames as a balanced tree to keep the query plan shallow with many inputs."""
    if len(dfs) == 1:
        return dfs[0]
    mid = len(dfs) // 2
    return _union_balanced(dfs[:mid]).union(_union_balanced(dfs[mid:]))
