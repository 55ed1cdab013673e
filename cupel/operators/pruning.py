"""Pushdown predicates that let a scan skip files that cannot contain the requested values."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from cupel.columns import column


def build_range_filter(values_df: DataFrame) -> Column:
    """Build a predicate of a few ranges covering every value in the first column of ``values_df``.

    The ranges are pushed down to the scan, which skips older files when the column increases over
    time, as dates and sequential IDs do. Integers are bucketed by the base-16 log of their distance
    from the maximum, one range per bucket, so a few old values do not force a scan of all newer data.
    """
    value_col = column(values_df.columns[0])
    data_type = values_df.schema[0].dataType
    # Collect the bounds as strings so that time zone conversion cannot shift timestamps.
    bound_exprs = [F.min(value_col).cast("string"), F.max(value_col).cast("string")]
    ranges = values_df.agg(*bound_exprs).collect()
    if isinstance(data_type, IntegralType) and (max_value := ranges[0][1]) is not None:
        bucket = F.floor(F.log(16.0, float(max_value) - value_col + 1))
        ranges = (
            values_df.groupBy(bucket.alias("age"))
            .agg(*bound_exprs)
            .drop("age")
            .collect()
        )
    return reduce(
        or_,
        [
            value_col.between(*[F.lit(bound).cast(data_type) for bound in bounds])
            for bounds in ranges
        ],
    )
