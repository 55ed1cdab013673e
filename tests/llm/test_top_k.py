"""Test term-at-a-time top-k search against brute-force scoring of all pairs."""

import math
import random

import pytest

from cupel.llm import top_k
from tests.comparing import assert_same_rows
from tests.llm import corpus


def create_embeddings_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    return corpus.with_conflicting_columns(df)


def reference_top_k(rows, k: int):
    vectors = {
        vec_id: [math.floor(256 * x) for x in values]
        for vec_id, values in rows
        if None not in (vec_id, values)
        and all(x is not None and math.isfinite(x) for x in values)
    }
    for query_id, query in vectors.items():
        candidates = [
            (vec_id, vector) for vec_id, vector in vectors.items() if vec_id != query_id
        ]
        negated_scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        ]
        for rank, (negated_score, vec_id) in enumerate(
            sorted(negated_scores)[:k], start=1
        ):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize("density", [0.1, 1.0])
def test_ranking_is_exact_across_shards_and_query_blocks(spark, density):
    rng = random.Random(2)

    def generate_vector():
        return [
            rng.choice([-1, -0.001, 0.5, 1]) * (rng.random() < density)
            for _ in range(9)
        ]

    edge_case_vectors = [
        None,
        [],
        [0.0],
        [1.0, None],
        [math.nan],
        [-math.inf],
        [1e6] * 12,
        *[[0.5] * 9] * 8,
    ]
    random_vectors = [list(map(float, generate_vector())) for _ in range(120)]
    rows = [*enumerate(edge_case_vectors + random_vectors, start=-20), (None, [1.0])]
    rows += rows[30:33]
    vectors_df = top_k.quantize(create_embeddings_df(spark, rows))
    hits_df = top_k.search(
        vectors_df, vectors_df, 5, rows_per_shard=30, queries_per_block=50
    )
    assert_same_rows(hits_df, reference_top_k(rows, 5))


def test_returns_all_candidates_when_fewer_than_k(spark):
    vectors_df = top_k.quantize(
        create_embeddings_df(spark, [(1, [1.0]), (2, [-1.0])]), scale=2
    )
    assert_same_rows(
        top_k.search(vectors_df, vectors_df, 5), [(1, 1, 2, -4), (2, 1, 1, -4)]
    )
    self_hits_df = top_k.search(vectors_df, vectors_df, 1, exclude_self=False)
    assert_same_rows(self_hits_df, [(1, 1, 1, 4), (2, 1, 2, 4)])


def test_empty_queries_or_candidates_return_no_hits(spark):
    vectors_df = top_k.quantize(create_embeddings_df(spark, [(1, [1.0])]))
    empty_df = top_k.quantize(create_embeddings_df(spark, []))
    assert top_k.search(vectors_df, empty_df, 5).collect() == []
    assert top_k.search(empty_df, vectors_df, 5).collect() == []
