"""Exact top-k search by inner product, with exhaustive term-at-a-time accumulation.

Candidates are hash-partitioned into shards and queries into blocks, both of bounded size, so neither
side needs to fit in memory. Every block is scored against every shard's inverted index. Each
block-shard pair produces a local top-k per query, and these results are merged.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.llm import arrays
from cupel.llm.postings import InvertedIndex, top_k_indices
from cupel.storage.scratch import materialize

# Small enough for a batch's score arrays to fit in the CPU cache together.
_QUERY_BATCH_SIZE = 8
_HITS_SCHEMA = pa.schema(dict.fromkeys(("query_id", "vec_id", "score"), pa.int64()))


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize embeddings and materialize them as sparse vectors with ``vec_id`` and ``terms``.

    ``terms`` holds each nonzero ``floor(scale * x)``. Rows whose ``embedding`` is null, or has a
    null or non-finite component, are dropped.
    """
    is_finite = "x -> coalesce(abs(double(x)) < double('inf'), false)"
    term_expr = f"(x, place) -> named_struct('term', place, 'weight', floor({scale} * double(x)))"
    vectors_df = embeddings.filter(f"forall(embedding, {is_finite})").selectExpr(
        "vec_id",
        f"filter(transform(embedding, {term_expr}), entry -> entry.weight <> 0) AS terms",
    )
    return materialize(vectors_df, "vectors")


def search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = True,
    rows_per_shard: int = 8192,
    queries_per_block: int = 8192,
) -> DataFrame:
    """Return up to ``k`` top candidates per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have ``vec_id`` and ``terms``, a list of distinct integer ``term`` values, each with
    a ``weight``. Ties are broken by the smaller id. A missing term counts as zero, so vector lengths
    may differ, and a candidate with no shared terms scores 0. Rows with a null id or null terms are
    dropped, and rows are deduplicated by id. Scores are exact if they fit in 64 bits, and wrap
    around otherwise.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def score_pair(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _top_k_in_shard(
            _deduplicate_by_id(block), _deduplicate_by_id(shard), k + exclude_self
        )

    queries, num_blocks = _assign_partitions(queries, "block", queries_per_block)
    candidates, num_shards = _assign_partitions(candidates, "shard", rows_per_shard)
    queries = queries.selectExpr(
        "*", f"explode(sequence(0, {num_shards - 1})) AS shard"
    )
    candidates = candidates.selectExpr(
        "*", f"explode(sequence(0, {num_blocks - 1})) AS block"
    )
    hits_df = (
        queries.groupBy("block", "shard")
        .cogroup(candidates.groupBy("block", "shard"))
        .applyInArrow(score_pair, "query_id bigint, vec_id bigint, score bigint")
    )
    if exclude_self:
        hits_df = hits_df.filter("query_id <> vec_id")
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return hits_df.selectExpr("query_id", rank_expr, "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _assign_partitions(
    vectors: DataFrame, partition_column: str, rows_per_partition: int
) -> tuple[DataFrame, int]:
    vectors = vectors.selectExpr("bigint(vec_id) AS vec_id", "terms").dropna()
    num_partitions = max(math.ceil(vectors.count() / rows_per_partition), 1)
    hash_columns = {
        partition_column: F.pmod(F.hash("vec_id"), num_partitions),
        "variant": F.xxhash64("terms"),
    }
    return vectors.withColumns(hash_columns), num_partitions


def _deduplicate_by_id(vectors: pa.Table) -> pa.Table:
    """Return one row per ``vec_id``, sorted by id."""
    vectors = vectors.sort_by([("vec_id", "ascending"), ("variant", "ascending")])
    return vectors.take(arrays.run_starts(vectors["vec_id"].to_numpy()))


def _top_k_in_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    if not len(shard):
        return _HITS_SCHEMA.empty_table()
    index = InvertedIndex(shard["terms"].combine_chunks())
    candidate_ids = shard["vec_id"].to_numpy()
    hits = []
    for queries in block.to_batches(_QUERY_BATCH_SIZE):
        scores = index.scores(queries["terms"])
        query_idx, candidate_idx = top_k_indices(scores, k)
        columns = [
            np.asarray(queries["vec_id"])[query_idx],
            candidate_ids[candidate_idx],
            scores[query_idx, candidate_idx],
        ]
        hits.append(pa.record_batch(columns, schema=_HITS_SCHEMA))
    return pa.Table.from_batches(hits, _HITS_SCHEMA).combine_chunks()
