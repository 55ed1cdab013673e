"""Near-duplicate detection using SimHash fingerprints (Charikar, STOC 2002)."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.llm import arrays, hamming
from cupel.llm.arrays import Batches
from cupel.llm.documents import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    filter_by_keys,
    select_keyed_texts,
)
from cupel.operators.components import find_connected_components
from cupel.operators.joins import lookup_join
from cupel.storage.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42
# The largest batch that cannot overflow a 16-bit counter.
_SHINGLE_BATCH_SIZE = 2**16 - 1


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, the signed 64-bit ``fingerprint`` and ``component_id`` for each row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and each
    connected component is identified by its smallest ``doc_id``. Null, empty and blank texts have
    fingerprint zero and are matched like any other. Rows with a null id are also matched, but
    never supply the component id.
    """
    with_roots = _find_component_roots(docs, shingle_words, max_distance)
    components = with_roots.groupBy("root").agg(
        F.min("doc_id").alias("least_id"), F.count("*").alias("n")
    )
    components = materialize(components.filter("n > 1").drop("n"), "components")
    return lookup_join(with_roots, components, ["root"], spread_by="_id").selectExpr(
        "doc_id", "fingerprint", "coalesce(least_id, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per component, the one with the smallest id, preserving all columns."""
    with_roots = _find_component_roots(docs, shingle_words, max_distance)
    min_keys = with_roots.groupBy("root").agg(
        F.min(F.struct(*KEY_COLUMNS)).alias("key")
    )
    return filter_by_keys(docs, min_keys.select("key.*"))


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. Every occurrence of
    a shingle is counted. A text with fewer than ``shingle_words`` words forms a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *[islice(words, start, None) for start in range(min(shingle_words, len(words)))]
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(chunk := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(chunk)
    return np.packbits(2 * bit_counts > num_shingles).view("<i8").item()


def _find_component_roots(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Label each row with ``root``, the smallest fingerprint in its connected component.

    Fingerprints are deduplicated first, so each is searched only once.
    """
    fingerprints = select_keyed_texts(docs).mapInArrow(
        partial(_compute_fingerprints, shingle_words=shingle_words),
        f"{KEY_SCHEMA}, doc_id bigint, fingerprint bigint",
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    distinct = materialize(fingerprints.select("fingerprint").distinct(), "distinct")
    roots = find_connected_components(hamming.find_edges(distinct, max_distance)).toDF(
        "fingerprint", "root"
    )
    with_roots = lookup_join(fingerprints, roots, ["fingerprint"], spread_by="_id")
    return materialize(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint")), "rooted"
    )


def _compute_fingerprints(batches: Batches, shingle_words: int) -> Batches:
    for batch in arrays.slice_batches(batches):
        texts = batch["text"].cast(pa.binary()).to_pylist()
        fingerprints = pa.array(
            [fingerprint(text, shingle_words) for text in texts], pa.int64()
        )
        yield arrays.append_columns(
            batch.drop_columns("text"), fingerprint=fingerprints
        )
