"""Exactly-once processing of ingestion batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.columns import INGESTED_AT
from cupel.storage.parallel import run_concurrently
from cupel.storage.store import Commit, TableStore


def apply_new_batches(
    store: TableStore,
    job_name: str,
    increment_df: DataFrame,
    merge_fn: Callable[[Commit, DataFrame], object],
    oldest_first: bool = False,
) -> None:
    """Call ``merge_fn`` with the complete batches that the job has not applied yet.

    The batches are recorded in the ``<job_name>_batches`` table in the same commit. With
    ``oldest_first``, a new batch older than an already applied one raises ``ValueError``.
    """
    ledger_table = f"{job_name}_batches"
    store.refresh()
    pending_df = increment_df
    if ledger_table in store:
        pending_df = pending_df.join(
            store.read(ledger_table), INGESTED_AT, "left_anti"
        ).to(increment_df.schema)
    oldest_batch, newest_batch = pending_df.agg(
        F.min(INGESTED_AT), F.max(INGESTED_AT)
    ).first()
    if oldest_batch is None and ledger_table in store:
        return
    watermark = store.marks.get(ledger_table, "")
    if oldest_first and oldest_batch is not None and oldest_batch < watermark:
        raise ValueError(
            f"batch {oldest_batch} comes too late: {job_name} has already applied {watermark}"
        )
    with store.commit() as commit:
        commit.marks[ledger_table] = max(watermark, newest_batch or "")
        run_concurrently(
            store.spark,
            lambda: merge_fn(commit, pending_df),
            lambda: commit.append(
                ledger_table, pending_df.select(INGESTED_AT).distinct()
            ),
        )
