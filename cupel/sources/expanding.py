"""Flat-map a Python generator over a DataFrame whose rows are files or file splits."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

_ROWS_PER_BATCH = 256
_BYTES_PER_TASK = 128 * 1024**2


def flat_map_rows(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    input_cols: Sequence[str],
    passthrough_cols: Sequence[str],
    result_ddl: str,
) -> DataFrame:
    """Call ``func`` with the ``input_cols`` of each row and emit one row per tuple it yields.

    The output has the ``passthrough_cols``, followed by the columns declared in ``result_ddl``.
    """
    result_schema = StructType.fromDDL(result_ddl)
    arrow_schema = to_arrow_schema(result_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = (
                (row_index, *result)
                for row_index, values in enumerate(
                    zip(*batch.select(input_cols).columns)
                )
                for result in func(*[value.as_py() for value in values])
            )
            for chunk in batched(results, _ROWS_PER_BATCH):
                row_indices, *columns = zip(*chunk)
                passthrough_arrays = (
                    batch.select(passthrough_cols).take(list(row_indices)).columns
                )
                result_arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(columns, arrow_schema)
                ]
                yield pa.record_batch(
                    [*passthrough_arrays, *result_arrays],
                    [*passthrough_cols, *arrow_schema.names],
                )

    projected_df = df.select(*dict.fromkeys([*passthrough_cols, *input_cols]))
    return projected_df.mapInArrow(
        map_batches,
        StructType([*(df.schema[name] for name in passthrough_cols), *result_schema]),
    )


def estimate_task_count(spark: SparkSession, size_bytes: int) -> int:
    """Return the number of tasks to use for reading ``size_bytes`` of input."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(size_bytes / _BYTES_PER_TASK)
    )
