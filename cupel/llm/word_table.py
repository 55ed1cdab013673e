"""Lookup table of a corpus's distinct pre-tokens, each encoded once.

Joining a corpus to this table is extremely skewed, so the join is split in two. The most frequent
words, up to a byte limit, are broadcast and joined map-side. The remaining rare words go through
a regular shuffle join.
"""

from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.llm import arrays
from cupel.llm.arrays import Batches
from cupel.llm.tokenizer import Encoder, PreTokenizer, Vocabulary
from cupel.storage.scratch import materialize

BROADCAST_BYTES = 8 * 1024**2
RARE_WORD_INDEX = -1

# Use larger slices than the default, because each slice repeats some work per distinct word.
SLICE_BYTES = 2 * arrays.SLICE_BYTES

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MIN_COMMON_OCCURRENCES = 4
_MAX_COMMON_WORD_BYTES = 1024


class WordTable(NamedTuple):
    """Common and rare word tables, each with ``word``, ``pieces`` and optionally ``ids``.

    ``common`` is sorted by descending frequency. Token IDs that fit in 16 bits are stored as int16
    and may wrap to negative values, so read them with :func:`widen_ids`.
    """

    common: Broadcast[pa.Table]
    rare: DataFrame


def build(
    texts: DataFrame,
    vocabulary: Vocabulary,
    with_ids: bool,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> WordTable:
    """Count pre-tokens in the ``text`` column, then encode and materialize the distinct ones."""
    schema = "word string, occurrences bigint"
    fits_16_bits = max(vocabulary.tokenizer.get_vocab().values()) < 2**16
    id_sql_type, id_type = (
        ("smallint", pa.int16()) if fits_16_bits else ("int", pa.int32())
    )
    encode = partial(
        _encode_words, vocabulary.definition, id_type if with_ids else None
    )
    words_df = _materialize_and_clean_shuffle(
        texts.select("text")
        .mapInArrow(partial(_count_words, splitter=vocabulary.splitter), schema)
        .groupBy("word")
        .agg(F.sum("occurrences").alias("occurrences"))
        .mapInArrow(
            encode, f"{schema}, pieces int" + f", ids array<{id_sql_type}>" * with_ids
        )
    )
    is_common = _build_frequent_word_filter(words_df, broadcast_bytes)
    common = (
        words_df.filter(is_common).toArrow().sort_by([("occurrences", "descending")])
    )
    return WordTable(
        texts.sparkSession.sparkContext.broadcast(common.drop_columns("occurrences")),
        words_df.filter(~is_common).drop("occurrences"),
    )


def lookup_common_indices(words: pa.Array, common: pa.Table) -> np.ndarray:
    """Return each word's row index in the broadcast ``common`` table, or ``RARE_WORD_INDEX``."""
    matches = pc.index_in(common["word"], words).combine_chunks()
    indices = np.full(len(words), RARE_WORD_INDEX, np.int32)
    indices[matches.drop_null().to_numpy()] = np.flatnonzero(matches.is_valid())
    return indices


def widen_ids(stored_ids: pa.Array) -> np.ndarray:
    """Convert stored token IDs to little-endian 32-bit integers."""
    ids = stored_ids.to_numpy()
    return ids.view(f"u{ids.itemsize}").astype("<i4")


def _materialize_and_clean_shuffle(words_df: DataFrame) -> DataFrame:
    """Materialize the words and delete shuffle files that Spark would keep until a later GC."""
    conf = words_df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        return materialize(words_df, "words")
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _build_frequent_word_filter(words_df: DataFrame, broadcast_bytes: int) -> Column:
    """Build a predicate that selects the most frequent words that fit in ``broadcast_bytes``.

    The cutoff comes from a frequency histogram of at most 256 rows.
    """
    word_bytes = F.octet_length("word")
    eligible = (F.col("occurrences") >= _MIN_COMMON_OCCURRENCES) & (
        word_bytes <= _MAX_COMMON_WORD_BYTES
    )
    bucket = F.floor(4 * F.log2("occurrences"))
    histogram = (
        words_df.filter(eligible)
        .groupBy(bucket)
        .agg(F.sum(word_bytes + 4 * F.col("pieces") + 12))
    )
    bytes_by_bucket = dict(sorted(histogram.collect(), reverse=True))
    running_totals = zip(bytes_by_bucket, accumulate(bytes_by_bucket.values()))
    return eligible & bucket.isin(
        [bucket_id for bucket_id, total in running_totals if total <= broadcast_bytes]
    )


def _count_words(batches: Batches, splitter: PreTokenizer) -> Batches:
    for batch in arrays.slice_batches(batches, limit=SLICE_BYTES):
        words = splitter.split(batch["text"])
        yield pa.record_batch(
            {"word": words.distinct, "occurrences": np.bincount(words.codes)}
        )


def _encode_words(
    definition: Broadcast[str], id_type: pa.DataType | None, batches: Batches
) -> Batches:
    encoder = Encoder(definition.value)
    for batch in batches:
        ids = encoder.encode(batch["word"])
        encoded = arrays.append_columns(batch, pieces=ids.value_lengths())
        if id_type is not None:
            encoded = arrays.append_columns(
                encoded, ids=ids.cast(pa.list_(id_type), safe=False)
            )
        yield encoded
