"""Decode uploaded files in parallel, each with its own header.

An *uploads* table has one row per file: ``upload_id`` (unique, in arrival order),
``batch_time``, ``source_system``, ``file_name``, and either inline ``content`` or ``spans`` (byte
ranges in storage). Optional columns are ``read_as``, which overrides the file format, and
``version``, a number that changes whenever the file changes.

Decoding produces *blocks*: a few dozen records from one file, plus its header. Header-dependent
expressions are therefore evaluated once per block, while large files still spread across tasks.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.operators.sizes import repartition_small_input
from cupel.sources import decoding
from cupel.sources.decoding import DEFERRED, INGESTED
from cupel.sources.expanding import flat_map_rows, estimate_task_count
from cupel.sources.large_csv import decode_large_csv
from cupel.storage.folders import Folder
from cupel.storage.scratch import materialize, make_scratch_path
from cupel.storage.task_files import SPAN

# A CSV file larger than this is read by several tasks, in chunks of this size.
CHUNK_BYTES = 2 * 1024**2

_UPLOAD_COLUMNS = {
    "upload_id": "bigint",
    "batch_time": "timestamp_ntz",
    "source_system": "string",
    "file_name": "string",
}
_PASSED_ON = (*_UPLOAD_COLUMNS, "version")

# Estimated cost of opening a file, as the number of bytes that could be decoded in the same time.
_OPENING_BYTES = 256 * 1024


def has_extension(extension: str) -> Column:
    """Check whether the lowercased ``file_name`` ends with ``extension``, which must be lowercase."""
    return F.lower("file_name").endswith(extension)


def normalize_uploads(uploads: DataFrame) -> DataFrame:
    """Cast an uploads table to the declared types and add defaults for missing optional columns."""
    required_exprs = {
        name: f"cast({name} AS {data_type})"
        for name, data_type in _UPLOAD_COLUMNS.items()
    }
    payload_col = "spans" if "spans" in uploads.columns else "content"
    defaults = {
        "content": "binary(NULL)" if payload_col == "spans" else "content",
        "spans": f"cast(NULL AS array<{SPAN}>)",
        "read_as": r"regexp_extract(lower(file_name), '[.][^.]*\\z', 0)",
        "version": f"xxhash64({', '.join(required_exprs.values())}, {payload_col})",
    }
    optional_exprs = {
        name: name if name in uploads.columns else expr
        for name, expr in defaults.items()
    }
    column_exprs = required_exprs | optional_exprs
    return uploads.selectExpr(
        *[f"{expr} AS {name}" for name, expr in column_exprs.items()]
    )


def decode(
    uploads: DataFrame,
    with_records: bool = True,
    store: Callable[[DataFrame], DataFrame] = partial(materialize, purpose="blocks"),
) -> DataFrame:
    """Decode all uploads into materialized blocks. An unreadable file does not fail the batch.

    Each block has the upload's ID, batch time, source system, file name and version, plus ``status``
    (``ingested``, ``unsupported`` or ``unreadable``), ``problem``, the file's ``digest``, ``header``
    and ``row_count``, ``first_row_no`` and ``records``. Every upload has a block with
    ``first_row_no`` 1. If ``with_records`` is false, that is its only block and it has no records.

    Uploads are scanned once, without shuffling file content. The scan emits an empty, deferred
    block for each large CSV file, and a second pass reads those files in parallel. ``store`` writes
    the blocks of each pass, to scratch storage by default, and returns the written data.
    """
    spark = uploads.sparkSession
    uploads = _repartition_uploads(uploads)
    decoder = partial(
        decoding.file_blocks,
        with_records=with_records,
        large_bytes=CHUNK_BYTES,
        spill_folder=Folder(spark, make_scratch_path(spark, "large-files")).uri,
    )
    input_cols = ["read_as", "content", "spans"]
    blocks = store(
        flat_map_rows(uploads, decoder, input_cols, _PASSED_ON, decoding.BLOCK_SCHEMA)
    )
    is_deferred = F.col("status") == DEFERRED
    large_files_df = blocks.filter(is_deferred).select(*_PASSED_ON, "spans")
    if read_cost := _estimate_read_cost(large_files_df):
        large_file_blocks = store(
            decode_large_csv(
                large_files_df,
                CHUNK_BYTES,
                estimate_task_count(spark, read_cost),
                with_records,
            )
        )
        return blocks.filter(~is_deferred).union(large_file_blocks)
    return blocks


def files(blocks: DataFrame) -> DataFrame:
    """Return one row per upload, regardless of status."""
    return blocks.filter("first_row_no = 1").drop("first_row_no", "records")


def get_readable_files(blocks: DataFrame) -> DataFrame:
    """Return one row per readable upload, including header-only files."""
    return files(blocks).filter(F.col("status") == INGESTED)


def get_skipped_files(blocks: DataFrame) -> DataFrame:
    """Return one row per skipped upload, with its status and error message."""
    skipped_df = files(blocks).filter(F.col("status") != INGESTED)
    return skipped_df.select(*_UPLOAD_COLUMNS, "status", "problem")


def lowercase_header() -> Column:
    """Lowercase a block's header for case-insensitive column matching across files."""
    return F.expr("transform(header, name -> lower(name))")


def places(names: Column, header: Column) -> Column:
    """Return the zero-based index of each name's first occurrence in ``header``, or -1 if absent."""

    def find_indices(bound_header: Column) -> Column:
        return F.transform(
            names, lambda name: F.array_position(bound_header, name).cast("int") - 1
        )

    # Bind the header to a lambda argument so it is evaluated once instead of once per name.
    return F.transform(F.array(header), find_indices)[0]


def records(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per record, with ``cells`` and a one-based ``row_no`` per upload."""
    passthrough_cols = [
        name for name in blocks.columns if name not in ("first_row_no", "records")
    ]
    exploded_df = blocks.selectExpr("*", "posexplode(records) AS (record_index, cells)")
    return exploded_df.selectExpr(
        *passthrough_cols, "first_row_no + record_index AS row_no", "cells"
    )


def cells(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per cell. Text is untrimmed and null tokens appear as null."""
    exploded_df = records(blocks).selectExpr(
        "*", "posexplode(cells) AS (cell_index, cell)"
    )
    return exploded_df.selectExpr(
        "upload_id",
        "row_no",
        "cell_index + 1 AS column_no",
        "header[cell_index] AS column_name",
        "cell",
    )


def _repartition_uploads(uploads: DataFrame) -> DataFrame:
    """Normalize and repartition uploads for decoding.

    Rows with ``spans`` only reference their content, so Spark underestimates their cost.
    """
    if "spans" not in uploads.columns:
        return repartition_small_input(
            normalize_uploads(uploads), "upload_id", like=uploads
        )
    num_partitions = estimate_task_count(
        uploads.sparkSession, _estimate_read_cost(uploads)
    )
    return normalize_uploads(uploads).repartition(num_partitions, "upload_id")


def _estimate_read_cost(files: DataFrame) -> int:
    sizes_df = files.select(F.explode("spans.size").alias("size"))
    return sizes_df.agg(F.sum(F.col("size") + _OPENING_BYTES)).first()[0] or 0
