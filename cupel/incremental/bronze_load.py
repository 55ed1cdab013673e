"""Incremental Bronze ingestion with duplicate file detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.columns import KEPT_ROW_ORDER, ROW_ORDER
from cupel.operators.dedup import mark_duplicates
from cupel.plans.bronze_job import append_records
from cupel.sources.decoding import INGESTED
from cupel.sources.uploads import decode, files
from cupel.storage.store import TableStore

LEDGER = "bronze_load_ledger"
LOADED, RESENT = "loaded", "resent"


def load_new_uploads(store: TableStore, uploads: DataFrame) -> None:
    """Record unseen uploads in the ledger and append the records of non-duplicate files.

    A readable file is marked ``resent`` if its SHA-256 digest matches a loaded file of any name.
    ``uploads`` may include already processed uploads; they are not decoded again.
    """
    store.refresh()
    loaded_df = None
    if LEDGER in store:
        ledger_df = store.read(LEDGER)
        min_new_id = (
            uploads.join(ledger_df, "upload_id", "left_anti")
            .agg(F.min("upload_id"))
            .first()[0]
        )
        if min_new_id is None:
            return
        is_recent = F.col("upload_id") >= min_new_id
        uploads = uploads.filter(is_recent).join(
            ledger_df.filter(is_recent), "upload_id", "left_anti"
        )
        loaded_df = _with_row_order(ledger_df.filter(F.col("status") == LOADED))

    blocks_df = decode(uploads)
    entries_df = _build_ledger_entries(files(blocks_df), loaded_df)
    with store.commit() as commit:
        to_load_df = commit.append(LEDGER, entries_df).filter(F.col("status") == LOADED)
        append_records(commit, blocks_df.join(to_load_df, "upload_id", "left_semi"))


def _build_ledger_entries(
    incoming_df: DataFrame, loaded_df: DataFrame | None
) -> DataFrame:
    is_readable = F.col("status") == INGESTED
    marked_df = mark_duplicates(
        _with_row_order(incoming_df), [F.col("digest")], is_readable, loaded_df
    )
    is_new = f"status = '{INGESTED}' AND {KEPT_ROW_ORDER} IS NULL"
    return marked_df.selectExpr(
        "upload_id",
        "file_name",
        f"if({is_new}, '{LOADED}', if(status = '{INGESTED}', '{RESENT}', status)) AS status",
        f"{KEPT_ROW_ORDER} AS first_upload_id",
        f"if({is_new}, row_count, 0) AS rows_loaded",
        "digest",
    )


def _with_row_order(uploads: DataFrame) -> DataFrame:
    return uploads.withColumn(ROW_ORDER, F.col("upload_id"))
