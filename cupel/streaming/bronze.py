"""Streaming ingestion of uploads into the Bronze layer."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cupel.plans import bronze_job
from cupel.sources.uploads import get_skipped_files
from cupel.storage.parallel import run_concurrently
from cupel.storage.store import Commit, TableStore
from cupel.streaming import sink


def ingest_uploads(
    uploads: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Append each upload's records to Bronze with lineage columns, and log skipped files.

    The table schema evolves when a file introduces a new column.
    """

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        blocks_df = bronze_job.append_blocks(commit, batch_df)
        run_concurrently(
            store.spark,
            lambda: bronze_job.append_records(commit, blocks_df),
            lambda: commit.append(bronze_job.SKIPPED, get_skipped_files(blocks_df)),
        )

    return sink.start(uploads, store, "ingest_uploads", process_batch, interval)
