"""Streaming sink that commits each micro-batch to a table store exactly once."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cupel.session import is_local_mode
from cupel.storage.store import Commit, TableStore

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_stream_start_lock = Lock()


def start(
    stream_df: DataFrame,
    store: TableStore,
    name: str,
    process_batch: Callable[[Commit, DataFrame], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of new or updated rows to ``process_batch``.

    With an ``interval`` such as ``"1 minute"``, the query runs until stopped; otherwise it processes
    the available data and terminates. On restart it resumes from its checkpoint in the store. The
    batch ID is committed atomically with the writes, so replayed micro-batches are idempotent.
    """

    def commit_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        store.refresh()
        last_batch_id = store.marks.get(name, -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"the checkpoint of {name} is behind its tables; was it removed?"
            )
        if batch_id == last_batch_id:
            # Already committed, but stateful operators must process the rows to rebuild their state.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.commit() as commit:
            process_batch(commit, batch_df)
            commit.marks[name] = batch_id

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.root}/_streams/{name}")
        .trigger(**trigger)
        .foreachBatch(commit_batch_once)
    )
    with _limit_state_partitions(stream_df.sparkSession):
        return writer.start()


@contextmanager
def _limit_state_partitions(spark: SparkSession) -> Iterator[None]:
    """In local mode, cap shuffle partitions at the number of cores while a query starts.

    A query's partition count is fixed once it starts, and every micro-batch commits one state file
    per partition. On a cluster, the configured value is left unchanged.
    """
    with _stream_start_lock:
        configured_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
        if is_local_mode(spark):
            spark.conf.set(
                _SHUFFLE_PARTITIONS_KEY,
                min(int(configured_partitions), spark.sparkContext.defaultParallelism),
            )
        try:
            yield
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS_KEY, configured_partitions)
