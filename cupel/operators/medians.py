"""Compute exact medians at any cardinality.

Spark's ``median`` buffers all of a group's distinct values in one task's memory. This module counts
the values first and aggregates them directly only if cardinality is low. Otherwise it locates the
median using progressively finer buckets.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.numbers import nan_to_null
from cupel.operators.joins import lookup_join
from cupel.storage.scratch import materialize

# Buckets per power of two at each refinement level. Doubles span about 2**12 powers of two (both
# signs) with 2**52 values each, so no level, including the final pass over the values themselves,
# processes more than about 2**22 rows per group.
_ZOOM_LEVELS = (2**10, 2**31)

# Maximum number of distinct values to aggregate directly in a single task.
MAX_DIRECT_VALUES = 200_000

_SKETCH_ACCURACY = 10_000


def compute_group_medians(
    rows: DataFrame, group_cols: Sequence[str], value: Column
) -> DataFrame:
    """Return the exact ``median`` of each group that has at least one value.

    For an even count, the two middle values are averaged. Null and NaN values are ignored, as are
    rows with a null in a grouping column.
    """
    return compute_medians_from_counts(
        value_counts(rows, group_cols, value), group_cols
    )


def value_counts(
    rows: DataFrame, group_cols: Sequence[str], value: Column
) -> DataFrame:
    """Materialize the per-group ``count`` of each ``value``, cast to double and including null."""
    counts = rows.groupBy(*group_cols, value.cast("double").alias("value")).count()
    return materialize(counts, "value-counts")


def compute_medians_from_counts(
    counts: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Like :func:`compute_group_medians`, but takes the output of :func:`value_counts`."""
    counts = counts.dropna()
    is_high_cardinality = F.col("count") > MAX_DIRECT_VALUES
    if counts.groupBy(*group_cols).count().filter(is_high_cardinality).isEmpty():
        return counts.groupBy(*group_cols).agg(_direct_median())
    return _compute_bucketed_medians(counts, group_cols)


def table_medians(rows: DataFrame, values: Mapping[str, Column]) -> dict[str, float]:
    """Return the exact median of each named expression, omitting those with no values.

    Prices and quantities have low cardinality, so a single counting pass is usually enough. Falls
    back to :func:`compute_group_medians` if there are too many distinct values for one task.
    """
    if not values:
        return {}
    value_array = F.array(*[value.cast("double") for value in values.values()])
    stacked = rows.select(F.posexplode(value_array).alias("position", "value")).dropna()
    medians = (
        stacked.groupBy("position", "value")
        .count()
        .limit(MAX_DIRECT_VALUES + 1)
        .groupBy("position")
        .agg(_direct_median(), F.count("*").alias("seen"))
        .collect()
    )
    if sum(row.seen for row in medians) > MAX_DIRECT_VALUES:
        medians = compute_group_medians(stacked, ["position"], F.col("value")).collect()
    names = list(values)
    return {names[row.position]: row.median for row in medians}


def approximate_medians(
    rows: DataFrame, values: Mapping[str, Column]
) -> dict[str, float]:
    """Like :func:`table_medians`, but uses a quantile sketch with at most 0.01% rank error."""
    if not values:
        return {}
    median_exprs = [
        F.percentile_approx(nan_to_null(x), 0.5, _SKETCH_ACCURACY)
        for x in values.values()
    ]
    medians = rows.agg(*median_exprs).first()
    return {name: median for name, median in zip(values, medians) if median is not None}


def _direct_median() -> Column:
    return F.expr("percentile(value, 0.5, count) AS median")


def _compute_bucketed_medians(
    counts: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Locate each group's median by searching coarse buckets, then fine buckets, then values."""
    bucket_exprs = {
        f"bucket_{resolution}": _log_bucket(resolution) for resolution in _ZOOM_LEVELS
    }
    counts = counts.withColumns(bucket_exprs)
    candidates = counts.selectExpr("*", "0L AS skipped", "bigint(NULL) AS total")
    for bucket_col in bucket_exprs:
        buckets = candidates.groupBy(*group_cols, bucket_col).agg(
            F.sum("count").alias("count"),
            F.min("skipped").alias("skipped"),
            F.min("total").alias("total"),
        )
        median_buckets = materialize(
            _select_median_rows(buckets, group_cols, bucket_col), "middle-buckets"
        )
        candidates = lookup_join(
            counts,
            median_buckets,
            [*group_cols, bucket_col],
            spread_by="value",
            how="inner",
        )
    return (
        _select_median_rows(candidates, group_cols, "value")
        .groupBy(*group_cols)
        .agg(F.avg("value").alias("median"))
    )


def _log_bucket(resolution: int) -> Column:
    """Return a non-decreasing log-scale bucket ID, with ``resolution`` buckets per power of two.

    The offset of 1075 keeps the log term positive, since the smallest positive double is 2**-1074.
    """
    return F.expr(
        f"coalesce(rint(sign(value) * (log2(abs(value)) + 1075) * {resolution}D), 0D)"
    )


def _select_median_rows(
    counts: DataFrame, group_cols: Sequence[str], position: str
) -> DataFrame:
    """Select the one or two rows per group that contain the median ranks.

    ``skipped`` is the number of the group's values below the input rows. ``total`` is the group's
    full value count, and is null while the input still covers the whole group.
    """
    running_window = (
        Window.partitionBy(*group_cols)
        .orderBy(position)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        counts.select(
            *group_cols,
            position,
            "count",
            (
                F.min("skipped").over(group_window)
                + F.sum("count").over(running_window)
            ).alias("through"),
            F.coalesce("total", F.sum("count").over(group_window)).alias("total"),
        )
        .filter("2 * through >= total AND 2 * (through - count) <= total")
        .select(*group_cols, position, F.expr("through - count AS skipped"), "total")
    )
