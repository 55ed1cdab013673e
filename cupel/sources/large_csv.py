"""Read a CSV file of any size in parallel across tasks.

Parsing rules are the same as for small files, including quoted line breaks. Tasks read byte ranges
directly from the file, and only one small metadata row per range is shuffled:

1. Scan fixed-size *chunks* for candidate record boundaries.
2. Resolve the boundaries in file order to produce record-aligned *splits* (indexed by ``piece_no``).
3. Compute per-split statistics to assign row numbers and validate the file.
4. Decode the splits of readable files.
"""

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from cupel.sources import csv_chunks, decoding
from cupel.sources.csv_file import UNCLOSED_QUOTE_ERROR, csv_rows
from cupel.sources.decoding import INGESTED, UNREADABLE, Block
from cupel.sources.expanding import flat_map_rows
from cupel.storage.task_files import SPAN, Span, read_spans, span

_CHUNK_SCAN_SCHEMA = (
    "crossings array<struct<cut: int, state: int>>, chunk_digest binary"
)
_SPLIT_SCHEMA = f"piece_no bigint, spans array<{SPAN}>, digest string"
_SPLIT_STATS_SCHEMA = "first_row array<string>, rows bigint, widest int, problem string"
_SPLITS_PER_BATCH = 1024


def decode_large_csv(
    files_df: DataFrame,
    chunk_bytes: int,
    num_partitions: int,
    with_records: bool = True,
) -> DataFrame:
    """Decode files given by ``upload_id`` and ``spans`` into blocks, passing other columns through.

    Each file's ``digest`` is the hash of its concatenated chunk digests.
    """
    chunk_expr = f"""named_struct('path', whole.path, 'start', whole.start + offset,
        'size', least(whole.size - offset, {chunk_bytes})) AS chunk"""
    chunks_df = (
        files_df.select(
            F.struct(files_df.drop("spans").columns).alias("upload"),
            "upload_id",
            "spans",
        )
        .selectExpr("*", "posexplode(spans) AS (span_no, whole)")
        .selectExpr("*", f"explode(sequence(0L, whole.size, {chunk_bytes}L)) AS offset")
        .selectExpr("upload", "upload_id", "span_no", "offset", chunk_expr)
    )
    chunk_keys = ["upload_id", "span_no", "offset"]
    scanned_df = flat_map_rows(
        chunks_df.repartition(num_partitions, *chunk_keys),
        _scan_chunk,
        ["chunk"],
        chunks_df.columns,
        _CHUNK_SCAN_SCHEMA,
    )

    schema = StructType([*chunks_df.schema[:2], *StructType.fromDDL(_SPLIT_SCHEMA)])
    splits_df = (
        scanned_df.repartition(num_partitions, "upload_id")
        .sortWithinPartitions(chunk_keys)
        .mapInArrow(
            partial(_chunks_to_split_batches, schema=to_arrow_schema(schema)), schema
        )
        .repartition(num_partitions, "upload_id", "piece_no")
    )
    split_stats_df = flat_map_rows(
        splits_df,
        _measure_split,
        ["piece_no", "spans"],
        schema.names,
        _SPLIT_STATS_SCHEMA,
    )
    blocks = flat_map_rows(
        _with_file_totals(split_stats_df).repartition(
            num_partitions, "upload_id", "piece_no"
        ),
        partial(_decode_split, with_records=with_records),
        ["piece_no", "spans", "rows_before", "file"],
        ["upload"],
        decoding.BLOCK_SCHEMA,
    )
    return blocks.select("upload.*", *Block._fields)


def _with_file_totals(split_stats_df: DataFrame) -> DataFrame:
    """Add row offsets and file-level aggregates. Each window holds one row per split of a file."""
    ordered_window = Window.partitionBy("upload_id").orderBy("piece_no")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    file_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    aggregates = {
        name: F.first(name, ignorenulls=True)
        for name in ("first_row", "problem", "digest")
    }
    aggregates |= {"rows": F.sum("rows"), "widest": F.max("widest")}
    return split_stats_df.withColumns(
        {
            "rows_before": F.coalesce(F.sum("rows").over(preceding_window), F.lit(0)),
            "file": F.struct(
                *[agg.over(file_window).alias(name) for name, agg in aggregates.items()]
            ),
        }
    )


def _scan_chunk(chunk: Span) -> Iterator[tuple]:
    """Yield a chunk's parser state transitions and digest.

    An unreadable chunk is treated as empty; ``_measure_split`` reports the error later.
    """
    try:
        content = read_spans([chunk])
    except ValueError:
        content = b""
    yield csv_chunks.compute_transitions(content), hashlib.sha256(content).digest()


def _chunks_to_split_batches(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    splits = (
        (upload, upload["upload_id"], piece_no, *split)
        for upload, chunks in groupby(rows, itemgetter("upload"))
        for piece_no, split in enumerate(_compute_splits(chunks))
    )
    for split_batch in batched(splits, _SPLITS_PER_BATCH):
        yield pa.record_batch(list(map(list, zip(*split_batch))), schema=schema)


def _compute_splits(
    scanned_chunks: Iterable[dict],
) -> Iterator[tuple[list[Span] | None, str | None]]:
    """Yield ``(spans, digest)`` for each split.

    Only the last split carries the file digest. Its spans are ``None`` if a quote is unclosed.
    """
    state = csv_chunks.FILE_START
    spans = []
    digest = hashlib.sha256()
    for row in scanned_chunks:
        digest.update(row["chunk_digest"])
        path, start, size = row["chunk"].values()
        boundary, state = row["crossings"][state].values()
        if boundary is None:
            spans.append(row["chunk"])
        else:
            yield [*spans, span(path, start, boundary)], None
            spans = [span(path, start + boundary, size - boundary)]
    yield None if state == csv_chunks.IN_QUOTES else spans, digest.hexdigest()


def _rows(piece_no: int, spans: Sequence[Span] | None) -> Iterator[list[str]]:
    if spans is None:
        raise ValueError(UNCLOSED_QUOTE_ERROR)
    return csv_rows(
        decoding.read_bounded_bytes(spans, "a record"), starts_file=piece_no == 0
    )


def _measure_split(piece_no: int, spans: Sequence[Span] | None) -> Iterator[tuple]:
    try:
        yield *decoding.measure(_rows(piece_no, spans)), None
    except ValueError as error:
        yield None, 0, 0, str(error)


def _decode_split(
    piece_no: int,
    spans: Sequence[Span] | None,
    rows_before: int,
    file: dict,
    with_records: bool,
) -> Iterable[Block]:
    """Decode a split into blocks. ``rows_before`` includes the header row.

    If the file has no records to emit, only its first split returns a block.
    """
    first_block = _build_first_block(**file)
    if not with_records or not first_block.row_count:
        return [first_block] if piece_no == 0 else []
    records = islice(_rows(piece_no, spans), rows_before == 0, None)
    return decoding.build_blocks(
        first_block._replace(first_row_no=max(rows_before, 1)), records
    )


def _build_first_block(
    first_row: list[str] | None,
    problem: str | None,
    digest: str,
    rows: int,
    widest: int,
) -> Block:
    if problem:
        return Block(UNREADABLE, problem)
    try:
        header = decoding.READERS[".csv"].checked_header(first_row, widest)
    except ValueError as error:
        return Block(UNREADABLE, str(error))
    return Block(INGESTED, None, digest, header, rows - 1)
