"""Performance heuristics based on Spark's plan size estimates. None of them affects results."""

from pyspark.sql import DataFrame

# Approximate minimum file split size that Spark assigns to a scan task.
_BYTES_PER_SCAN_TASK = 4 * 1024**2
# Smaller partitions do not justify the task overhead, even for expensive transformations.
_MIN_BYTES_PER_TASK = 256 * 1024
# Beyond this many tasks, small-file overhead outweighs the extra parallelism.
_MAX_TASKS = 32


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, derived from file sizes, without triggering a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def will_broadcast(df: DataFrame, size_factor: int = 1) -> bool:
    """Whether ``packing`` times the estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) * size_factor <= threshold


def repartition_small_input(
    df: DataFrame, partition_col: str, like: DataFrame | None = None
) -> DataFrame:
    """Repartition a small input to increase parallelism before expensive per-row work.

    A large input already has enough splits and is not shuffled. If ``df`` comes from a join, pass
    the scanned table as ``like`` to use its size estimate instead.
    """
    size_bytes = estimate_size_bytes(df if like is None else like)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(num_cores, _MAX_TASKS, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_tasks, partition_col)
        if num_tasks > 1 + 2 * (size_bytes // _BYTES_PER_SCAN_TASK)
        else df
    )
