"""Top-N rankings, overall and per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.operators.ordered import with_running_totals

# Largest N computed by merging each task's top rows; a larger N uses a range-partitioned sort.
MAX_MERGED_LIST = 10_000


def quantize_metric(metric: str | Column) -> Column:
    """Scale a metric by 1e6 and round it, so floating-point summation order does not affect ranks."""
    return F.rint((F.col(metric) if isinstance(metric, str) else metric) * 1e6)


def rank_top_n(rows: DataFrame, metric: str, tiebreaker: str, top_n: int) -> DataFrame:
    """Return the ``top_n`` rows by descending metric, with a leading 1-based ``rank`` column.

    Ranks are unique: values equal to six decimal places are ordered by ascending ``tiebreaker``.
    """
    if top_n < 0:
        raise ValueError(f"top_n must not be negative, but is {top_n}")
    scored_df = rows.withColumn("_score", quantize_metric(metric))
    order = [F.desc_nulls_last("_score"), tiebreaker]
    if top_n <= MAX_MERGED_LIST:
        top_df = scored_df.orderBy(*order).limit(top_n)
        ranked_df = top_df.withColumn(
            "rank", F.row_number().over(Window.orderBy(*order))
        )
    else:
        ranked_df = with_running_totals(scored_df, order, {"rank": F.lit(1)}).filter(
            F.col("rank") <= top_n
        )
    return ranked_df.select(F.col("rank").cast("int"), *rows.columns)


def rank_top_n_per_group(
    rows: DataFrame,
    group_cols: Sequence[str | Column],
    order: Sequence[str | Column],
    top_n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``top_n`` rows of each group, with a 1-based rank in ``rank_col``.

    For ``top_n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default), Spark
    applies the limit in each task before the shuffle, so a skewed group is never shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= top_n)
