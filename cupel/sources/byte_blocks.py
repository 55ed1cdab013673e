"""Reassemble files stored as one byte block per row into an uploads table."""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from cupel.storage.folders import Folder
from cupel.storage.scratch import materialize, make_scratch_path
from cupel.storage.task_files import SPAN, write_unique_file

_SPAN_SCHEMA = f"""file_id bigint, block_id bigint, batch_time timestamp_ntz, source_system string,
    file_name string, version bigint, span {SPAN}"""


def assemble_files(blocks_df: DataFrame, read_as: str | None = None) -> DataFrame:
    """Build one upload per ``file_id`` from its ``content`` blocks, ordered by ``block_id``.

    ``batch_time``, ``source_system`` and ``file_name`` come from the first block. ``read_as``,
    such as ``.csv``, selects the reader regardless of the file extension.

    Blocks are range-partitioned and sorted, so their content is shuffled only once. Each task
    writes its span of a file to the shared folder, so no task has to process an entire file.
    """
    spark = blocks_df.sparkSession
    schema = StructType.fromDDL(_SPAN_SCHEMA)
    metadata_cols = [
        F.col(field.name).cast(field.dataType) for field in schema.fields[:5]
    ]
    folder = Folder(spark, make_scratch_path(spark, "files")).uri
    write_partition = partial(
        _write_spans, folder=folder, schema=to_arrow_schema(schema)
    )
    spans_df = (
        blocks_df.select(
            *metadata_cols,
            F.xxhash64(*metadata_cols, "content").alias("version"),
            "content",
        )
        .repartitionByRange("file_id", "block_id")
        .sortWithinPartitions("file_id", "block_id")
        .mapInArrow(write_partition, schema)
    )
    uploads_df = spans_df.groupBy(F.col("file_id").alias("upload_id")).agg(
        *[F.min_by(name, "block_id").alias(name) for name in schema.names[2:5]],
        F.expr("sort_array(collect_list(struct(block_id, span))).span AS spans"),
        F.bit_xor("version").alias("version"),
    )
    uploads_df = materialize(uploads_df, "uploads")
    return uploads_df.withColumn("read_as", F.lit(read_as)) if read_as else uploads_df


def _write_spans(
    batches: Iterator[pa.RecordBatch], folder: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Write one span per file in this partition and yield a row describing it.

    Each row holds the first block's metadata, the XOR of the block versions and the written span.
    """
    for _, file_batches in groupby(_split_by_file(batches), itemgetter(0)):
        metadata = {}

        def iter_content() -> Iterator[bytes]:
            for _, batch in file_batches:
                if not metadata:
                    metadata.update(
                        batch[:1].drop_columns("content").to_pylist()[0], version=0
                    )
                metadata["version"] ^= np.bitwise_xor.reduce(
                    batch["version"].to_numpy()
                ).item()
                yield b"".join(batch["content"].drop_null().to_pylist())

        span = write_unique_file(folder, iter_content())
        yield pa.RecordBatch.from_pylist([metadata | {"span": span}], schema)


def _split_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        unique_ids = np.unique_all(batch["file_id"].to_numpy())
        for file_id, start, count in zip(
            unique_ids.values, unique_ids.indices, unique_ids.counts
        ):
            yield file_id, batch.slice(start, count)
