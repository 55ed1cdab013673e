"""Write pages to a deterministic, sharded WARC archive and read them back.

Records are range-partitioned into shards and sorted by URL and id, and a shard's files roll over by
compressed size. A file is renamed to its final name only when complete, and the archive is committed
by writing its manifest. Readers follow the manifest, so orphan files from failed tasks are ignored.
"""

import math
from bisect import bisect_right
from datetime import datetime
from functools import partial
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cupel.llm import arrays, warc_files
from cupel.llm.arrays import Batches
from cupel.llm.warc_format import PageRef, build_page_record
from cupel.operators.joins import lookup_join
from cupel.storage.folders import Folder
from cupel.storage.formats import JSON, read_files, write_files
from cupel.storage.scratch import materialize

MANIFEST = "manifest"

# Beyond this limit, shards grow instead. This bounds the keys collected to compute shard boundaries.
_MAX_SHARDS = 20_000
_SAMPLES_PER_SHARD = 16
_BOUNDARY_BYTES = 256
_HEADER_BYTES = 500


def write_warc_archive(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    max_file_bytes: int = 1024**3,
    shard_bytes: int = 16 * 1024**2,
) -> DataFrame:
    """Write one record per row, dated ``captured_at`` in UTC, and return the manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id, then URL, is written as a response record, as are exact duplicates of that row, and the rest
    become revisit records. A shard holds about ``shard_bytes`` before compression. File names and
    contents depend only on the rows and arguments, not on partitioning, row order or retries.

    Null HTML is written as an empty payload. Null ids and null or empty URLs read back as null. An
    empty input produces an empty manifest. Raises ``FileExistsError`` if ``path`` already contains
    a manifest.
    """
    spark = pages.sparkSession
    folder = Folder(spark, path)
    if folder.has(MANIFEST):
        raise FileExistsError(f"{path} already holds an archive")
    target = warc_files.Target(
        folder.uri, f"{captured_at:%Y-%m-%dT%H:%M:%SZ}", max_file_bytes
    )

    pages = pages.selectExpr(
        "bigint(page_id)", "string(url)", "binary(nvl(string(html), '')) AS payload"
    ).withColumns({"content": F.unhex(F.sha2("payload", 256)), "key": _sort_key()})
    index_df = materialize(
        pages.withColumn("size", F.length("payload")).drop("payload"), "index"
    )
    revisit_targets_df = materialize(
        _find_revisit_targets(index_df, min_revisit_bytes), "originals"
    )
    boundaries = _compute_shard_boundaries(index_df, shard_bytes)
    manifest_df = (
        lookup_join(
            pages, revisit_targets_df, ["content"], spread_by="key", skew_like=index_df
        )
        .mapInArrow(
            partial(_serialize_records, boundaries=boundaries, date=target.date),
            "key binary, shard int, member binary",
        )
        .repartitionById(len(boundaries) + 1, "shard")
        .sortWithinPartitions("shard", "key", "member")
        .mapInArrow(
            partial(warc_files.write_shards, target=target),
            from_arrow_schema(warc_files.MANIFEST_SCHEMA),
        )
    )
    staging_name = f"{MANIFEST}-{uuid4().hex}.open"
    write_files(manifest_df, f"{path}/{staging_name}", JSON)
    folder.rename(staging_name, MANIFEST)
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the archive manifest, with one row per file.

    Columns: ``file_name``, ``shard``, ``serial``, ``records``, ``size_bytes`` and ``sha256``.
    """
    return read_files(
        spark,
        [f"{path}/{MANIFEST}"],
        from_arrow_schema(warc_files.MANIFEST_SCHEMA),
        JSON,
    )


def read_warc_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archive as one row per record, with the ``Capture`` fields and ``file_name``.

    Each file is streamed by its own task. Reading fails if a file is missing, is truncated or does
    not match its digests.
    """
    manifest_df = read_manifest(spark, path)
    return manifest_df.repartition(max(manifest_df.count(), 1)).mapInArrow(
        partial(warc_files.read_files, folder=Folder(spark, path).uri),
        from_arrow_schema(warc_files.CAPTURE_SCHEMA),
    )


def _sort_key() -> Column:
    """Build a binary sort key from URL and id, so that a single URL can span several shards."""
    unsigned_id = F.lpad(F.hex(F.col("page_id").bitwiseXOR(-(2**63))), 16, "0")
    return F.concat_ws("\0", F.nvl("url", F.lit("")), unsigned_id).cast("binary")


def _find_revisit_targets(index_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    return (
        index_df.where(F.col("size") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
        .drop("copies")
    )


def _compute_shard_boundaries(index_df: DataFrame, shard_bytes: int) -> list[bytes]:
    """Return the lower-bound key of every shard except the first, from a size-weighted sample.

    Spark's range partitioning samples randomly. Sampling by key hash keeps this deterministic.
    """
    record_bytes = F.col("size").cast("bigint") + _HEADER_BYTES
    total_bytes = index_df.agg(F.sum(record_bytes)).first()[0] or 0
    bytes_per_sample = math.ceil(
        max(shard_bytes, total_bytes / _MAX_SHARDS) / _SAMPLES_PER_SHARD
    )
    sample_df = index_df.where(
        F.pmod(F.xxhash64("key"), bytes_per_sample) < record_bytes
    )
    keys = (
        sample_df.select(F.substring("key", 1, _BOUNDARY_BYTES)).distinct().toArrow()[0]
    )
    return sorted(keys.to_pylist())[_SAMPLES_PER_SHARD::_SAMPLES_PER_SHARD]


def _serialize_records(batches: Batches, boundaries: list[bytes], date: str) -> Batches:
    """Serialize records and assign shards, compressing before the sort to reduce shuffle size."""
    for batch in arrays.slice_batches(batches, "payload"):
        shard_ids, gzip_members = [], []
        for row in batch.to_pylist():
            page = PageRef(row["page_id"], row["url"])
            original = PageRef(**row["original"]) if row["original"] else page
            revisit_target = None if original == page else original
            shard_ids.append(bisect_right(boundaries, row["key"]))
            gzip_members.append(
                build_page_record(page, row["payload"], date, revisit_target)
            )
        yield arrays.append_columns(
            batch.select(["key"]),
            shard=pa.array(shard_ids, pa.int32()),
            member=gzip_members,
        )
