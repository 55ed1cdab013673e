"""BPE encoding and decoding using lookup tables of distinct words and token pieces."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders

from cupel.columns import column
from cupel.llm import arrays, word_table
from cupel.llm.arrays import Batches
from cupel.llm.documents import KEY_COLUMNS, KEY_SCHEMA, select_keyed_texts
from cupel.llm.tokenizer import PreTokenizer, Vocabulary
from cupel.llm.word_table import (
    RARE_WORD_INDEX,
    SLICE_BYTES,
    lookup_common_indices,
    widen_ids,
)

_ENCODED_SLICE_BYTES = 256 * 1024

# Per-row overhead far exceeds the cost of a join probe, so decoding packs this many ids per row.
_IDS_PER_ROW = 8


def encode(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    broadcast_bytes: int = word_table.BROADCAST_BYTES,
) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``ids`` and ``packed_ids`` (the ids as little-endian int32).

    Each distinct word in the corpus is encoded once, and its ids are joined back by position.
    Documents are shuffled not as text but as an ``outline``: a one- or two-byte index per common
    word and a placeholder per rare word. A separate join looks up the ids for the placeholders.

    No special tokens are added, but any that appear in the text are encoded to their ids. Null or
    empty text produces no ids. Rows with a null or duplicate ``doc_id`` are encoded independently.
    """
    vocabulary = Vocabulary(docs.sparkSession, tokenizer_path)
    texts_df = select_keyed_texts(docs)
    word_lookup = word_table.build(
        texts_df, vocabulary, with_ids=True, broadcast_bytes=broadcast_bytes
    )
    split_kwargs = {"splitter": vocabulary.splitter, "common": word_lookup.common}
    word_indices_df = texts_df.mapInArrow(
        partial(_encode_common_words, **split_kwargs),
        f"{KEY_SCHEMA}, doc_id bigint, outline binary",
    )
    rare_ids_df = (
        texts_df.mapInArrow(
            partial(_extract_rare_words, **split_kwargs),
            f"{KEY_SCHEMA}, position int, word string",
        )
        .join(word_lookup.rare, "word")
        .repartition(*KEY_COLUMNS)
        .groupBy(KEY_COLUMNS)
        .agg(F.expr("sort_array(collect_set(struct(position, ids))).ids AS fillings"))
    )
    return word_indices_df.join(rare_ids_df, KEY_COLUMNS, "left").mapInArrow(
        partial(_assemble_token_ids, common=word_lookup.common),
        "doc_id bigint, ids array<int>, packed_ids binary",
    )


def decode(encoded_df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Replace the ``ids`` column with the decoded ``text``, overwriting any column of that name.

    Every id is joined to its token piece. The vocabulary has a fixed size and is broadcast, so a
    row's pieces stay contiguous and ordered, and are concatenated without a shuffle. Special tokens
    are kept. Null and unknown ids are skipped, and a row without ids decodes to an empty string. If
    the tokenizer has no decoder, pieces are separated by spaces.
    """
    spark = encoded_df.sparkSession
    tokenizer = Vocabulary(spark, tokenizer_path).tokenizer
    pieces_df = spark.createDataFrame(_build_piece_table(tokenizer))
    passthrough_columns = encoded_df.drop("ids", "text").columns
    slots = range(_IDS_PER_ROW)
    id_fields_sql = ", ".join(
        f"get(ids, start + {slot}) AS id_{slot}" for slot in slots
    )
    starts_sql = f"sequence(0, greatest(size(ids) - 1, 0), {_IDS_PER_ROW})"
    chunks_df = (
        encoded_df.select(
            F.struct(*map(column, passthrough_columns)).alias("row"),
            F.expr(
                f"transform({starts_sql}, start -> struct({id_fields_sql})) AS groups"
            ),
        )
        .selectExpr("row", "posexplode_outer(groups) AS (position, ids)")
        .select("*", "ids.*")
    )
    for slot in slots:
        lookup_df = pieces_df.toDF(f"id_{slot}", f"piece_{slot}")
        chunks_df = chunks_df.join(F.broadcast(lookup_df), f"id_{slot}", "left")
    pieces_sql = ", ".join(f"coalesce(piece_{slot}, X'')" for slot in slots)
    chunks_df = chunks_df.selectExpr(
        "if(position > 0, NULL, row) AS row", f"concat({pieces_sql}) AS piece"
    )
    separator_len = len(_get_separator(tokenizer))
    text = F.make_valid_utf8(F.substr("piece", F.lit(separator_len + 1)).cast("string"))
    return chunks_df.mapInArrow(_assemble_texts, chunks_df.schema).select(
        "row.*", text.alias("text")
    )


def _encode_common_words(
    batches: Batches, splitter: PreTokenizer, common: Broadcast[pa.Table]
) -> Batches:
    for batch in arrays.slice_batches(batches, limit=SLICE_BYTES):
        words = splitter.split(batch["text"])
        shifted_indices = (
            lookup_common_indices(words.distinct, common.value) - RARE_WORD_INDEX
        )
        varints = arrays.concat_lists(
            _to_varints(shifted_indices).take(words.codes), words.offsets
        )
        packed_indices = arrays.as_binary(
            varints.offsets.to_numpy(), varints.values.to_numpy()
        )
        yield arrays.append_columns(batch.drop_columns("text"), outline=packed_indices)


def _extract_rare_words(
    batches: Batches, splitter: PreTokenizer, common: Broadcast[pa.Table]
) -> Batches:
    """Emit one row per rare word occurrence, with its position among the document's rare words."""
    for batch in arrays.slice_batches(batches, limit=SLICE_BYTES):
        words = splitter.split(batch["text"])
        is_rare = lookup_common_indices(words.distinct, common.value) == RARE_WORD_INDEX
        rare_positions = np.flatnonzero(is_rare[words.codes])
        offsets = np.searchsorted(rare_positions, words.offsets)
        doc_indices = arrays.offsets_to_group_ids(offsets)
        yield arrays.append_columns(
            batch.select(KEY_COLUMNS).take(doc_indices),
            position=(np.arange(len(rare_positions)) - offsets[doc_indices]).astype(
                np.int32
            ),
            word=words.distinct.take(words.codes[rare_positions]),
        )


def _assemble_token_ids(batches: Batches, common: Broadcast[pa.Table]) -> Batches:
    id_list_type = pa.list_(common.value["ids"].type.value_type)
    common_ids = common.value["ids"].combine_chunks().cast(id_list_type)
    for batch in arrays.slice_batches(batches, "outline", _ENCODED_SLICE_BYTES):
        shifted_indices, offsets = _from_varints(batch["outline"])
        indices = shifted_indices + RARE_WORD_INDEX
        rare_ids = batch["fillings"].flatten().cast(id_list_type)
        indices[indices == RARE_WORD_INDEX] = len(common_ids) + np.arange(len(rare_ids))
        id_lists = arrays.concat_lists(
            pa.concat_arrays([common_ids, rare_ids]).take(indices), offsets
        )
        id_offsets = id_lists.offsets.to_numpy()
        ids = widen_ids(id_lists.values)
        yield arrays.append_columns(
            batch.select(["doc_id"]),
            ids=arrays.as_lists(id_offsets, ids),
            packed_ids=arrays.as_binary(id_offsets, ids),
        )


def _to_varints(values: np.ndarray) -> pa.ListArray:
    """Encode values as varints: 7-bit groups, lowest first, with the high bit as continuation flag."""
    groups = values[:, None] >> np.arange(0, 32, 7, dtype=np.int32)
    is_needed = groups > 0
    is_needed[:, 0] = True
    groups = groups[is_needed]
    varint_bytes = np.where(groups > 127, groups | 128, groups).astype(np.uint8)
    return arrays.as_lists(arrays.sizes_to_offsets(is_needed.sum(axis=1)), varint_bytes)


def _from_varints(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode rows of packed varints into a flat array of values and per-row offsets."""
    varint_bytes = np.frombuffer(arrays.concat_bytes(encoded), np.uint8)
    ends = np.flatnonzero(varint_bytes < 128)
    sizes = np.diff(ends, prepend=-1)
    values = varint_bytes[ends].astype(np.int32)
    for lookback in range(1, sizes.max(initial=1)):
        incomplete = np.flatnonzero(sizes > lookback)
        values[incomplete] = (
            values[incomplete] << 7 | varint_bytes[ends[incomplete] - lookback] & 127
        )
    return values, np.searchsorted(
        ends, arrays.sizes_to_offsets(arrays.byte_lengths(encoded))
    )


def _get_separator(tokenizer: Tokenizer) -> bytes:
    return b" " if tokenizer.decoder is None else b""


def _build_piece_table(tokenizer: Tokenizer) -> pa.Table:
    """Map each token ``id`` to its ``piece``: the separator followed by the token's decoded bytes."""
    if tokenizer.decoder is None:
        char_to_byte = {}
    elif isinstance(tokenizer.decoder, decoders.ByteLevel):
        char_to_byte = _build_byte_alphabet()
    else:
        raise ValueError("the tokenizer's decoder must be byte-level or absent")
    token_to_id = tokenizer.get_vocab(with_added_tokens=True)
    separator = _get_separator(tokenizer)
    pieces = [
        (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )
        for token in token_to_id
    ]
    return pa.table(
        {
            "id": pa.array(token_to_id.values(), pa.int32()),
            "piece": [separator + piece for piece in pieces],
        }
    )


def _build_byte_alphabet() -> dict[str, int]:
    """Build the character-to-byte mapping for byte-level BPE.

    Visible bytes use their Latin-1 character; the rest use consecutive code points from U+0100.
    """
    remapped_bytes = [
        byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
    ]
    visible = {chr(byte): byte for byte in range(256) if byte not in remapped_bytes}
    return visible | {
        chr(256 + index): byte for index, byte in enumerate(remapped_bytes)
    }


def _assemble_texts(batches: Batches) -> Batches:
    """Concatenate consecutive pieces into texts. ``row`` is set only on each text's first piece."""
    pending = []
    for batch in batches:
        starts = np.flatnonzero(batch["row"].is_valid())
        if len(starts):
            yield _concat_pieces([*pending, batch[: starts[-1]]])
            pending, batch = [], batch[starts[-1] :]
        pending.append(batch)
    if pending:
        yield _concat_pieces(pending)


def _concat_pieces(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    combined = pa.concat_batches(batches)
    starts = np.flatnonzero(combined["row"].is_valid())
    pieces = arrays.as_lists(np.append(starts, len(combined)), combined["piece"])
    texts = pc.binary_join(pieces, pa.scalar(b"", combined["piece"].type))
    return pa.record_batch(
        [combined["row"].take(starts), texts], schema=combined.schema
    )
