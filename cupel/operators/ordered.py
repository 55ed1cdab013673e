"""Running totals and lag values over an ordered dataset too large for a single task.

Rows are range-partitioned and each partition is processed independently. State from preceding
partitions comes from a lookup table with one row per partition. Its size is bounded by the number
of shuffle partitions regardless of data volume, so it is safe to broadcast.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.storage.scratch import materialize

_SLICE_COLUMN = "_slice"


def with_running_totals(
    df: DataFrame, order: Sequence[str | Column], exprs: Mapping[str, Column]
) -> DataFrame:
    """Add each expression's running total as ``<name>`` and grand total as ``<name>_overall``.

    Expressions must not evaluate to null. Summing the constant 1 yields row numbers.
    """
    partitioned_df = _partition_by_range(df, order)
    preceding_window = Window.orderBy(_SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    full_window = preceding_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        partitioned_df.groupBy(_SLICE_COLUMN)
        .agg(*[F.sum(expr).alias(name) for name, expr in exprs.items()])
        .select(
            _SLICE_COLUMN,
            *[
                F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(name)
                for name in exprs
            ],
            *[F.sum(name).over(full_window).alias(f"{name}_overall") for name in exprs],
        )
    )
    running_window = (
        Window.partitionBy(_SLICE_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.col(name) + F.sum(expr).over(running_window)
        for name, expr in exprs.items()
    }
    return (
        partitioned_df.join(F.broadcast(offsets_df), _SLICE_COLUMN)
        .withColumns(totals)
        .drop(_SLICE_COLUMN)
    )


def with_previous(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """Add ``previous``, a struct of ``values`` lagged by one row, null on each group's first row."""
    partitioned_df = _partition_by_range(df, [*group_cols, *order])
    current_row = F.struct(
        F.struct(*group_cols).alias("group"), F.struct(*values).alias("values")
    )
    boundary_df = (
        partitioned_df.groupBy(_SLICE_COLUMN)
        .agg(F.max_by(current_row, F.struct(*group_cols, *order)).alias("last"))
        .select(
            _SLICE_COLUMN,
            F.lag("last").over(Window.orderBy(_SLICE_COLUMN)).alias("previous"),
        )
    )
    partition_window = Window.partitionBy(_SLICE_COLUMN).orderBy(*group_cols, *order)
    is_same_group = F.col("previous.group") == F.struct(*group_cols)
    return (
        partitioned_df.join(F.broadcast(boundary_df), _SLICE_COLUMN)
        .withColumn(
            "previous",
            F.coalesce(F.lag(current_row).over(partition_window), F.col("previous")),
        )
        .withColumn("previous", F.when(is_same_group, F.col("previous.values")))
        .drop(_SLICE_COLUMN)
    )


def _partition_by_range(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Range-partition the rows and tag each with its partition ID.

    Range boundaries are sampled, so the result is materialized to keep them stable across reads.
    """
    partitioned_df = df.repartitionByRange(*order).withColumn(
        _SLICE_COLUMN, F.spark_partition_id()
    )
    return materialize(partitioned_df, "slices")
