"""Write the Bronze layer from uploaded files or decoded tables."""

import re
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.columns import LINEAGE_COLUMNS, STATUS, column
from cupel.layers import bronze, bronze_uploads
from cupel.plans.exports import deliver
from cupel.sources.uploads import normalize_uploads, decode, files, get_skipped_files
from cupel.storage.formats import PARQUET
from cupel.storage.parallel import run_concurrently
from cupel.storage.store import Commit, TableStore

BLOCKS = "bronze_uploads"
MERGED = "bronze_merged"
FILE_SUMMARY = "bronze_file_summary"
BATCH_SUMMARY = "bronze_batch_summary"
SKIPPED = "bronze_skipped_files"


def write_uploads(
    commit: Commit, uploads: DataFrame, file_format: str = PARQUET
) -> DataFrame:
    """Decode uploads once and write their raw blocks, merged table, and file and batch summaries.

    Returns the merged table, which has a column for every header name.
    """
    commit.forget(BLOCKS, MERGED)
    blocks_df = append_blocks(commit, uploads)
    merged_df, *_ = run_concurrently(
        uploads.sparkSession,
        lambda: append_records(commit, blocks_df),
        lambda: commit.replace(FILE_SUMMARY, bronze_uploads.summarize_files(blocks_df)),
        lambda: commit.replace(
            BATCH_SUMMARY, bronze_uploads.summarize_batches(blocks_df)
        ),
        lambda: commit.replace(SKIPPED, get_skipped_files(blocks_df)),
    )
    deliver(commit, [MERGED, FILE_SUMMARY, BATCH_SUMMARY], file_format)
    return merged_df


def append_blocks(commit: Commit, uploads: DataFrame) -> DataFrame:
    """Decode uploads directly into the store and return their blocks."""
    return decode(uploads, store=partial(commit.append, BLOCKS))


def append_records(commit: Commit, blocks_df: DataFrame) -> DataFrame:
    """Append records from stored blocks to the merged table, adding new columns to its schema."""
    existing_cols = (
        bronze_uploads.get_data_columns(commit.read(MERGED)) if MERGED in commit else []
    )
    merged_cols = bronze_uploads.merge_header_names(blocks_df, existing_cols)
    return commit.append(MERGED, bronze_uploads.union_uploads(blocks_df, merged_cols))


def read_upload(store: TableStore, upload_id: int) -> DataFrame:
    """Read one upload with its original columns. Uploads that share a file name stay separate."""
    return bronze_uploads.extract_upload(store.read(BLOCKS), upload_id)


def write_tables(
    commit: Commit,
    sources: Sequence[bronze.Source],
    batch_time: datetime,
    source_system: str = bronze.DEFAULT_SOURCE_SYSTEM,
    file_format: str = PARQUET,
) -> DataFrame:
    """Write each source with lineage columns, then their union and the file and batch summaries.

    Each source keeps its own columns and is evaluated once. Returns the merged table.
    """
    spark = commit.store.spark
    table_names = [
        get_source_table_name(source_no, name)
        for source_no, (name, _) in enumerate(sources, start=1)
    ]

    def write_source(table_name: str, source: bronze.Source) -> bronze.Source:
        file_name, df = source
        with_lineage_df = bronze.stamp(df, file_name, batch_time, source_system)
        return file_name, commit.replace(table_name, with_lineage_df)

    stored_sources = run_concurrently(
        spark, *[partial(write_source, *pair) for pair in zip(table_names, sources)]
    )
    merged_df = bronze.union_sources(spark, [df for _, df in stored_sources])

    def write_summaries() -> None:
        summary_df = bronze.summarize_sources(
            spark, stored_sources, batch_time, source_system
        )
        summary_df = commit.replace(FILE_SUMMARY, summary_df)
        commit.replace(BATCH_SUMMARY, bronze.summarize_batch(summary_df, merged_df))

    def write_merged() -> None:
        if len(table_names) == 1:
            commit.attach(MERGED, commit.locations(table_names[0])[0], merged_df.schema)
        else:
            commit.replace(MERGED, merged_df)

    run_concurrently(spark, write_merged, write_summaries)
    deliver(commit, [*table_names, MERGED, FILE_SUMMARY, BATCH_SUMMARY], file_format)
    return commit.read(MERGED)


def get_source_table_name(source_no: int, file_name: str) -> str:
    """Return the table name for a source. The source number disambiguates duplicate file names."""
    safe_name = re.sub(r"[^A-Za-z0-9-]+", "_", file_name)
    return f"bronze_source_{source_no}_{safe_name}"


def uploads_changed(store: TableStore, uploads: DataFrame) -> bool:
    """Check whether any file was added, removed or modified since Bronze was written."""
    return _checksums_differ(
        normalize_uploads(uploads), files(store.read(BLOCKS)), F.col("version")
    )


def tables_changed(store: TableStore, sources: Sequence[bronze.Source]) -> bool:
    """Check whether any source's rows differ from its stored copy. Names and columns must match."""

    def has_changed(source_no: int, name: str, df: DataFrame) -> bool:
        df = bronze.rename_reserved_columns(df, (*LINEAGE_COLUMNS, STATUS))
        row_hash = F.xxhash64(F.to_json(F.struct(*map(column, df.columns))))
        return _checksums_differ(
            df, store.read(get_source_table_name(source_no, name)), row_hash
        )

    return any(
        has_changed(source_no, *source)
        for source_no, source in enumerate(sources, start=1)
    )


def _checksums_differ(
    incoming_df: DataFrame, stored_df: DataFrame, row_hash: Column
) -> bool:
    """Compare row counts and hash sums, which takes one scan per side and shuffles no input rows."""
    checksum_exprs = F.count("*"), F.sum(row_hash.cast("decimal(38,0)"))
    return (
        incoming_df.agg(*checksum_exprs).first()
        != stored_df.agg(*checksum_exprs).first()
    )
