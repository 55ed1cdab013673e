"""Infer data types for string columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.columns import column
from cupel.functions.inference import compatible_type_mask, inferred_type


def infer_types(df: DataFrame, col_names: Sequence[str]) -> dict[str, str]:
    """Infer the narrowest type that fits all values of each column, in a single pass."""
    if not col_names:
        return {}
    type_exprs = [
        inferred_type(F.lit(name), F.bit_and(compatible_type_mask(column(name))))
        for name in col_names
    ]
    return dict(zip(col_names, df.agg(*type_exprs).first()))
