"""Streaming source for a landing directory of Parquet files."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from cupel.storage.store import TableStore

StreamJob = Callable[[DataFrame, TableStore], StreamingQuery]

# A row group cannot be split across tasks. Small row groups let all cores read a batch in
# parallel, even if only a few tasks wrote it.
_ROW_GROUP_BYTES = 4 * 1024**2


def read_landing(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_bytes: int | None = None,
) -> DataFrame:
    """Stream a directory with an explicit schema. Files beyond ``max_bytes`` wait for a later trigger."""
    options = {} if max_bytes is None else {"maxBytesPerTrigger": max_bytes}
    return spark.readStream.schema(schema).options(**options).parquet(path)


def replay(batches: Iterable[DataFrame], store: TableStore, job: StreamJob) -> None:
    """Replay historical data through a streaming job, writing and processing one batch at a time.

    The job stops after each batch and resumes from its checkpoint, as a scheduled job would.
    """
    path = f"{store.root}/landing"
    for batch_df in batches:
        batch_df.write.option("parquet.block.size", _ROW_GROUP_BYTES).mode(
            "append"
        ).parquet(path)
        job(read_landing(store.spark, path, batch_df.schema), store).awaitTermination()
