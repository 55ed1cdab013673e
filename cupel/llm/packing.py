"""Pack documents into training sequences, splitting only those that exceed the sequence length."""

from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupel.llm import arrays, bins
from cupel.llm.arrays import Batches
from cupel.llm.documents import select_keyed_texts
from cupel.llm.tokenizer import Encoder, PreTokenizer, Vocabulary
from cupel.llm.word_table import RARE_WORD_INDEX, SLICE_BYTES, lookup_common_indices
from cupel.operators.ordered import with_running_totals
from cupel.storage.scratch import materialize

CAPACITY = 4096
END_ID = 1

_MAX_CACHED_WORDS = 400_000
_PIECES_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, packed_ids binary"
)
_PLACEMENT_SCHEMA = (
    "offset bigint, sequences bigint, lower_bound bigint, is_offered boolean"
)

# A sequence id encodes the pass, partition and bin, using this many bits for each of the last two.
_ID_BITS = 28


class PackingResult(NamedTuple):
    """Packed pieces, plus the sequence count and lower bound per ``pass_no`` and ``partition``."""

    pieces: DataFrame
    certificates: DataFrame


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split every ``capacity`` tokens, without a shuffle.

    Returns ``doc_id``, a zero-based ``piece``, ``start``, ``length`` and ``packed_ids`` as
    little-endian 32-bit integers. Null or empty text produces only the end token. Duplicate rows
    each produce their own pieces.
    """
    vocabulary = Vocabulary(docs.sparkSession, tokenizer_path)
    tokenize_batches = partial(
        _cut,
        splitter=vocabulary.splitter,
        definition=vocabulary.definition,
        capacity=capacity,
        end_id=end_id,
    )
    return (
        select_keyed_texts(docs)
        .select("doc_id", "text")
        .mapInArrow(tokenize_batches, _PIECES_SCHEMA)
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Replace ``packed_ids`` with ``ids_crc32`` to plan a packing without shuffling token ids."""
    return pieces.withColumn("ids_crc32", F.crc32("packed_ids")).drop("packed_ids")


def pack(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    pieces_per_partition: int = 8192,
    max_passes: int = 4,
) -> PackingResult:
    """Assign each piece a ``sequence_id`` and a contiguous ``offset``, overwriting those columns.

    Pieces are partitioned round-robin in ``length`` order, so partitions get similar length
    distributions. Each partition runs best-fit decreasing and compares its sequence count with a
    lower bound. If it meets the bound, it is certified optimal and releases only its least-full
    sequence for repacking. Otherwise it releases every sequence with spare capacity. Released
    sequences are repartitioned and repacked, and a new packing is accepted only if it is no worse,
    so the total sequence count never increases.

    Other columns are passed through. The result does not depend on the input partitioning.
    A length that is null, negative or greater than ``capacity`` raises an error.
    """
    materialized = materialize(
        pieces.drop("sequence_id", "offset").select(
            F.struct("*").alias("row"),
            F.col("length").cast("bigint").alias("length"),
            F.xxhash64("doc_id", "piece").alias("order"),
        ),
        "pieces",
    )
    pending = with_running_totals(
        materialized, ["length", "order"], {"sequence_id": F.lit(1)}
    )
    input_cols = pending.columns
    assigned = []
    certificates = []
    for pass_no in range(max_passes):
        num_partitions = max(-(-pending.count() // pieces_per_partition), 1)
        partition_key = F.xxhash64("sequence_id") if pass_no else F.col("sequence_id")
        partitioned = pending.withColumn(
            "partition", F.pmod(partition_key, num_partitions)
        )
        packed = materialize(_pack_partitions(partitioned, capacity, pass_no), "packed")
        partition_stats = packed.select(
            "partition", "sequences", "lower_bound"
        ).distinct()
        certificates.append(
            partition_stats.select(F.lit(pass_no).alias("pass_no"), "*")
        )
        if num_partitions == 1 or pass_no == max_passes - 1:
            assigned.append(packed)
            break
        assigned.append(packed.filter("NOT is_offered"))
        pending = packed.filter("is_offered").select(input_cols)
    return PackingResult(
        reduce(DataFrame.union, assigned).select("row.*", "sequence_id", "offset"),
        reduce(DataFrame.union, certificates),
    )


def pack_with_ids(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Run ``pack`` on the pieces, materializing and shuffling their ``packed_ids`` only once.

    The token ids are staged in a table while the packing is planned, then joined back on a
    surrogate key stored with them, since ``doc_id`` may be null or duplicated.
    """
    staged = materialize(
        pieces.withColumn("_piece_no", F.monotonically_increasing_id()), "ids"
    )
    assigned = pack(staged.drop("packed_ids"), capacity).pieces.hint("shuffle_hash")
    return assigned.join(staged.select("_piece_no", "packed_ids"), "_piece_no").drop(
        "_piece_no"
    )


def sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return each sequence's ``packed_ids``, with the ``doc_ids`` and ``offsets`` of its pieces."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "packed_ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.packed_ids, X'', (so_far, ids) -> concat(so_far, ids)) AS packed_ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def _pack_partitions(partitioned: DataFrame, capacity: int, pass_no: int) -> DataFrame:
    def pack_partition(rows: pa.Table) -> pa.Table:
        return _repack(rows, capacity, pass_no)

    schema = StructType([*partitioned.schema, *StructType.fromDDL(_PLACEMENT_SCHEMA)])
    return partitioned.groupBy("partition").applyInArrow(pack_partition, schema)


def _repack(rows: pa.Table, capacity: int, pass_no: int) -> pa.Table:
    rows = rows.sort_by([("length", "descending"), ("order", "ascending")])
    sizes = rows["length"].fill_null(-1).to_numpy()
    if sizes.min() < 0 or sizes.max() > capacity:
        raise ValueError(f"every length must be between 0 and {capacity}")
    bin_ids = bins.best_fit_decreasing(sizes, capacity)
    if pass_no:
        previous_bin_ids = np.unique_inverse(
            rows["sequence_id"].to_numpy()
        ).inverse_indices
        bin_ids = min(bin_ids, previous_bin_ids, key=np.max)

    bin_order = np.argsort(bin_ids, kind="stable")
    bin_ids = bin_ids[bin_order]
    offsets = arrays.sizes_to_offsets(sizes[bin_order])
    bin_starts = offsets[arrays.run_starts(bin_ids)]
    loads = np.diff(bin_starts, append=offsets[-1])
    lower_bound = bins.lower_bound(sizes, capacity)
    should_repack = loads < capacity
    if len(loads) == lower_bound:
        should_repack &= np.arange(len(loads)) == loads.argmin()
    base_sequence_id = (pass_no << _ID_BITS | rows["partition"][0].as_py()) << _ID_BITS
    return arrays.append_columns(
        rows.take(bin_order),
        sequence_id=base_sequence_id + bin_ids,
        offset=offsets[:-1] - bin_starts[bin_ids],
        sequences=np.full(len(rows), len(loads)),
        lower_bound=np.full(len(rows), lower_bound),
        is_offered=should_repack[bin_ids],
    )


def _cut(
    batches: Batches,
    splitter: PreTokenizer,
    definition: Broadcast[str],
    capacity: int,
    end_id: int,
) -> Batches:
    encoder = _CachingEncoder(definition.value)
    for batch in arrays.slice_batches(batches, limit=SLICE_BYTES):
        words = splitter.split(batch["text"])
        encoded = arrays.concat_lists(
            encoder.encode(words.distinct).take(words.codes), words.offsets
        )
        token_offsets = encoded.offsets.to_numpy()
        token_ids = np.insert(
            encoded.values.to_numpy(), token_offsets[1:], end_id
        ).astype("<u4")
        token_counts = np.diff(token_offsets).astype(np.int64) + 1
        piece_offsets = arrays.sizes_to_offsets(-(-token_counts // capacity))
        doc_indices = arrays.offsets_to_group_ids(piece_offsets)
        piece_indices = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
        lengths = np.minimum(
            token_counts[doc_indices] - piece_indices * capacity, capacity
        )
        yield arrays.append_columns(
            batch.select(["doc_id"]).take(doc_indices),
            piece=piece_indices.astype(np.int32),
            start=piece_indices * capacity,
            length=lengths,
            packed_ids=arrays.as_binary(arrays.sizes_to_offsets(lengths), token_ids),
        )


class _CachingEncoder(Encoder):
    """Caches token ids for the first words a task sees, which include all the frequent ones."""

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        self._known = pa.schema(
            {"word": pa.string(), "ids": pa.list_(pa.int32())}
        ).empty_table()

    def encode(self, pre_tokens: pa.Array) -> pa.ListArray:
        indices = lookup_common_indices(pre_tokens, self._known)
        cache_misses = np.flatnonzero(indices == RARE_WORD_INDEX)
        indices[cache_misses] = len(self._known) + np.arange(len(cache_misses))
        words = pre_tokens.take(cache_misses)
        new_entries = pa.table(
            [words, super().encode(words)], schema=self._known.schema
        )
        entries = pa.concat_tables([self._known, new_entries]).combine_chunks()
        self._known = entries[:_MAX_CACHED_WORDS]
        return entries["ids"].take(indices).combine_chunks()
