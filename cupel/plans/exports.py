"""Export tables for downstream tools as CSV, JSON Lines or Parquet."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame

from cupel.columns import EXPORTED_AT, ROW_ORDER, SOURCE_COLUMNS
from cupel.functions.dates import timestamp_literal
from cupel.storage.folders import Folder
from cupel.storage.formats import (
    CSV,
    JSON,
    PARQUET,
    validate_format,
    read_files,
    write_files,
)
from cupel.storage.manifest import build_manifest
from cupel.storage.parallel import run_concurrently
from cupel.storage.store import Commit, TableStore, validate_table_name

MANIFEST = "manifest"

_EXPORT_MARKER = "_export_schema"


class ExportResult(NamedTuple):
    """An export's output directory and a DataFrame backed by its files."""

    path: str
    rows: DataFrame


def export_table(
    df: DataFrame, folder: str, name: str, file_format: str
) -> ExportResult:
    """Write a DataFrame to ``<folder>/<name>`` as plain files that external tools can read.

    An existing export with the same name is replaced only after the new files are fully written,
    and is archived in ``<folder>/_earlier``. If the path exists but is not an export, it is left
    unchanged and ``FileExistsError`` is raised.
    """
    validate_table_name(name)
    spark = df.sparkSession
    root = str(folder).rstrip("/")
    export_dir = Folder(spark, root)
    if export_dir.has(name) and not export_dir.has(f"{name}/{_EXPORT_MARKER}"):
        raise FileExistsError(f"{root}/{name} exists and is not an export")
    attempt_id = f"{name}-{uuid4().hex[:8]}"
    write_files(df, f"{root}/_drafts/{attempt_id}", file_format)
    export_dir.publish_text(f"_drafts/{attempt_id}/{_EXPORT_MARKER}", df.schema.json())
    if export_dir.has(name):
        export_dir.rename(name, f"_earlier/{attempt_id}")
    export_dir.rename(f"_drafts/{attempt_id}", name)
    path = f"{root}/{name}"
    return ExportResult(path, read_files(spark, [path], df.schema, file_format))


def with_export_timestamp(summary_df: DataFrame, run_time: datetime) -> DataFrame:
    """Add ``export_timestamp`` to a summary so that consumers can check its freshness."""
    return summary_df.withColumn(EXPORTED_AT, timestamp_literal(run_time))


def deliver(commit: Commit, table_names: Sequence[str], file_format: str) -> None:
    """Write a text-format copy of each table as ``<name>.<format>``. No-op for Parquet.

    The next layer still reads Parquet, since CSV cannot distinguish null from the empty string.
    """
    validate_format(file_format)
    if file_format == PARQUET:
        return

    def write_text_copy(name: str) -> None:
        df = commit.read(name).drop(ROW_ORDER, SOURCE_COLUMNS)
        if commit.locations(name):
            commit.replace(f"{name}.{file_format}", df, file_format)
        else:
            commit.leave_empty(f"{name}.{file_format}", df.schema)

    run_concurrently(
        commit.store.spark, *[partial(write_text_copy, name) for name in table_names]
    )


def refresh_text_exports(commit: Commit) -> None:
    """Refresh existing CSV and JSON copies of the tables changed by this commit."""
    store = commit.store
    changed_tables = [
        name for name in store.names if commit.locations(name) != store.locations(name)
    ]
    for file_format in (CSV, JSON):
        deliver(
            commit,
            [name for name in changed_tables if f"{name}.{file_format}" in store],
            file_format,
        )


def write_manifest(store: TableStore, table_names: Sequence[str]) -> DataFrame:
    """Build a manifest of already published tables and write it in a separate commit."""
    with store.commit() as commit:
        return commit.replace(MANIFEST, build_manifest(store, table_names))
