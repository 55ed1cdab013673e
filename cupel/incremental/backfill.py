"""Split historical data into increments to backfill a new store through the incremental jobs."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cupel.columns import INGESTED_AT

DEFAULT_INCREMENTS = 3


def split_by_batch(
    df: DataFrame, num_increments: int = DEFAULT_INCREMENTS
) -> list[DataFrame]:
    """Split on ingestion batch boundaries, oldest first. The window sees only one row per batch."""
    bucket = F.ntile(num_increments).over(Window.orderBy(INGESTED_AT)).alias("share")
    batches_df = df.select(INGESTED_AT).distinct().select(INGESTED_AT, bucket)
    bounds_df = (
        batches_df.filter(F.col("share") < num_increments)
        .groupBy("share")
        .agg(F.max(INGESTED_AT))
    )
    return _cut(df, INGESTED_AT, [bound for _, bound in sorted(bounds_df.collect())])


def split_by_range(
    df: DataFrame, column_name: str, num_increments: int = DEFAULT_INCREMENTS
) -> list[DataFrame]:
    """Split into similarly sized increments by ascending ranges of a non-null numeric column."""
    quantiles = [i / num_increments for i in range(1, num_increments + 1)]
    upper_bounds = (
        df.agg(
            F.percentile_approx(column_name, quantiles, 100 * num_increments)
        ).first()[0]
        or []
    )
    return _cut(df, column_name, upper_bounds[:-1])


def _cut(
    df: DataFrame, column_name: str, upper_bounds: Sequence[Any]
) -> list[DataFrame]:
    """Split at inclusive upper bounds, using simple range predicates to enable file skipping."""
    increments = []
    for bound in upper_bounds:
        increments.append(df.filter(F.col(column_name) <= bound))
        df = df.filter(F.col(column_name) > bound)
    return [*increments, df]
