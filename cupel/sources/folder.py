"""Read a folder of files as an uploads table."""

from datetime import datetime
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.dates import timestamp_literal, utc_now
from cupel.operators.ordered import with_running_totals
from cupel.sources.expanding import flat_map_rows
from cupel.storage import task_files
from cupel.storage.folders import Folder
from cupel.storage.scratch import materialize

_ENTRY_SCHEMA = "path string, file_name string, is_file boolean, size_bytes bigint, modified_ns bigint"


def read_upload_folder(
    spark: SparkSession,
    path: str,
    batch_time: datetime | None = None,
    source_system: str | None = None,
) -> DataFrame:
    """Recursively list a folder (or glob) and return its files as a single batch of uploads.

    IDs are assigned by modification time, then path, so they stay stable as newer files are added.
    This only lists files; their content is read by the decoding tasks. A file is considered
    changed when its size or modification time changes.
    """
    listing_df = with_running_totals(
        list_files(spark, path), ["modified_ns", "path"], {"id": F.lit(1)}
    )
    source_system_col = F.lit(source_system).cast("string")
    uploads = listing_df.select(
        F.col("id").alias("upload_id"),
        timestamp_literal(batch_time or utc_now()).alias("batch_time"),
        source_system_col.alias("source_system"),
        "file_name",
        F.expr(
            "array(named_struct('path', path, 'start', 0L, 'size', size_bytes)) AS spans"
        ),
        F.xxhash64("path", "size_bytes", "modified_ns", source_system_col).alias(
            "version"
        ),
    )
    return materialize(uploads, "uploads")


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``path``, ``file_name``, ``size_bytes`` and ``modified_ns`` of every file.

    No file is excluded by name or size. Listing runs on executors, one directory level at a time.
    """
    roots = Folder(spark, path).matches()
    if not roots:
        raise FileNotFoundError(f"nothing is found at {path}")
    pending_df = spark.createDataFrame(pa.table({"path": roots}))
    pending_count = len(roots)
    file_dfs = []
    while pending_count:
        repartitioned_df = pending_df.repartition(
            min(pending_count, spark.sparkContext.defaultParallelism), "path"
        )
        entries_df = materialize(
            flat_map_rows(
                repartitioned_df, task_files.entries, ["path"], [], _ENTRY_SCHEMA
            ),
            "listing",
        )
        file_dfs.append(entries_df.filter("is_file").drop("is_file"))
        pending_df = entries_df.filter("NOT is_file")
        pending_count = pending_df.count()
    return reduce(DataFrame.union, file_dfs)
