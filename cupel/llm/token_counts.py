"""Count tokens per document without materializing the token sequences."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.llm import arrays, word_table
from cupel.llm.arrays import Batches
from cupel.llm.documents import KEY_COLUMNS, KEY_SCHEMA, select_keyed_texts
from cupel.llm.tokenizer import PreTokenizer, Vocabulary
from cupel.llm.word_table import RARE_WORD_INDEX, SLICE_BYTES, lookup_common_indices
from cupel.storage.scratch import materialize

_FREQUENCIES_SCHEMA = f"""{KEY_SCHEMA}, doc_id bigint, n_bytes bigint, common_tokens bigint,
    rare array<struct<word: string, frequency: bigint>>"""


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    broadcast_bytes: int = word_table.BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id``, UTF-8 ``n_bytes`` and ``n_tokens`` per row, adding no special tokens.

    The token count is computed once per distinct pre-token in the corpus. These counts are joined
    to each document's pre-token frequencies, and the products are summed. A null or empty text has
    zero bytes and zero tokens; a special token's string in a text counts as one token. Rows with
    null or duplicate ids are counted independently.
    """
    vocabulary = Vocabulary(docs.sparkSession, tokenizer_path)
    texts_df = select_keyed_texts(docs)
    word_lookup = word_table.build(
        texts_df, vocabulary, with_ids=False, broadcast_bytes=broadcast_bytes
    )
    count_common = partial(
        _count_common_tokens, splitter=vocabulary.splitter, common=word_lookup.common
    )
    frequencies_df = materialize(
        texts_df.mapInArrow(count_common, _FREQUENCIES_SCHEMA), "frequencies"
    )
    # Duplicate rows share a key. Each has one entry at position 0, so divide by that entry count.
    rare_tokens_df = (
        frequencies_df.select(
            *KEY_COLUMNS, F.posexplode("rare").alias("place", "entry")
        )
        .select(*KEY_COLUMNS, "place", "entry.*")
        .join(word_lookup.rare, "word")
        .groupBy(KEY_COLUMNS)
        .agg(F.expr("sum(frequency * pieces) DIV count_if(place = 0) AS rare_tokens"))
    )
    return frequencies_df.join(rare_tokens_df, KEY_COLUMNS, "left").selectExpr(
        "doc_id", "n_bytes", "common_tokens + coalesce(rare_tokens, 0) AS n_tokens"
    )


def _count_common_tokens(
    batches: Batches, splitter: PreTokenizer, common: Broadcast[pa.Table]
) -> Batches:
    """Per document, sum the token counts of common pre-tokens and list rare pre-token frequencies."""
    # RARE_WORD_INDEX selects the appended zero.
    token_counts = np.append(common.value["pieces"].to_numpy(), 0)
    for batch in arrays.slice_batches(batches, limit=SLICE_BYTES):
        words = splitter.split(batch["text"])
        num_codes = max(len(words.distinct), 1)
        doc_word_keys, frequencies = np.unique_counts(
            arrays.offsets_to_group_ids(words.offsets) * num_codes + words.codes
        )
        doc_indices, word_codes = np.divmod(doc_word_keys, num_codes)
        offsets = np.searchsorted(doc_indices, np.arange(len(batch) + 1))
        common_indices = lookup_common_indices(words.distinct, common.value)[word_codes]
        is_rare = common_indices == RARE_WORD_INDEX
        rare_columns = {
            "word": words.distinct.take(word_codes[is_rare]),
            "frequency": frequencies[is_rare],
        }
        yield arrays.append_columns(
            batch.drop_columns("text"),
            n_bytes=arrays.byte_lengths(batch["text"]).astype(np.int64),
            common_tokens=np.diff(
                arrays.sizes_to_offsets(frequencies * token_counts[common_indices])[
                    offsets
                ]
            ),
            rare=arrays.as_lists(
                arrays.sizes_to_offsets(is_rare)[offsets],
                pa.record_batch(rare_columns).to_struct_array(),
            ),
        )
