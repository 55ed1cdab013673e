"""Test the toxicity classifier, trained only from labels and evaluated on held-out documents."""

import numpy as np
import pyarrow as pa
import pytest

from cupel.llm import grams, queries, toxicity
from cupel.llm.ftrl import Example, Ftrl
from cupel.sources.feeds import read_feed
from tests.comparing import assert_same_rows
from tests.llm import corpus

TEXTS = [
    corpus.generate_text(80, n) if n % 4 else corpus.generate_toxic_text(80, n)
    for n in range(400)
]
LABELS = [(n, int(n % 4 == 0)) for n in range(300)]


def train_model(spark, labels, texts=TEXTS, partitions=2, **options):
    docs_df = corpus.create_documents_df(spark, enumerate(texts)).repartition(
        partitions
    )
    return toxicity.train(
        docs_df, spark.createDataFrame(labels, "doc_id int, toxic int"), **options
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_model(spark, LABELS)


def test_single_ftrl_step_matches_published_update_rule():
    optimizer = Ftrl(alpha=0.5, beta=1, l1=0.1, l2=2, epochs=1)
    weights = optimizer.fit(
        [Example(np.array([0, 2]), np.array([1.0, 0.1]), label=1)], 3
    )
    assert weights.tolist() == pytest.approx(
        [(0.5 - 0.1) / ((1 + 0.5) / 0.5 + 2), 0, 0]
    )


def test_ngrams_ignore_case_and_punctuation_and_respect_document_boundaries():
    ngrams = grams.Grams(pa.array(["A, b! «c» DRÔLE", "a b c drôle", "", "a"]))
    for count, (doc_indices, hashes) in zip(
        (4, 3, 2, 1, 1, 0), ngrams.hashed(), strict=True
    ):
        assert hashes[doc_indices == 0].tolist() == hashes[doc_indices == 1].tolist()
        assert np.bincount(doc_indices, minlength=4).tolist() == [
            count,
            count,
            0,
            count == 4,
        ]


def test_detects_unseen_toxic_word_variants_by_stem(model):
    variants = " ".join(
        toxic_word + suffix
        for toxic_word in corpus.TOXIC_WORDS
        for suffix in ("s", "ish")
    )
    assert (
        model.scores(pa.array([f"{corpus.generate_text(80)} {variants}"]))[0]
        >= toxicity.THRESHOLD
    )


def test_sparse_model_classifies_held_out_documents(model):
    predicted = model.scores(pa.array(TEXTS[300:])) >= toxicity.THRESHOLD
    assert predicted.tolist() == [n % 4 == 0 for n in range(300, 400)]
    assert len(model.features) < 100


def test_document_length_does_not_affect_classification(model):
    long_text = corpus.generate_text(50_000, "long")
    clean_score, toxic_score = model.scores(
        pa.array([long_text, f"{long_text} {' '.join(corpus.TOXIC_WORDS[:2])}"])
    )
    assert clean_score < toxicity.THRESHOLD <= toxic_score


def test_learns_toxic_word_pairs_from_skip_grams(spark):
    def make_text(n):
        first, last = ("you", "turnip") if n % 2 else ("turnip", "you")
        return f"{corpus.generate_text(9, n)} {first} w{n} {last} {corpus.generate_text(9, -n - 0.5)}"

    pair_model = train_model(
        spark, [(n, n % 2) for n in range(200)], map(make_text, range(200))
    )
    assert pair_model.scores(
        pa.array([make_text(500), make_text(501)])
    ).round().tolist() == [0, 1]


def test_model_is_unaffected_by_partitioning_and_invalid_or_duplicate_labels(
    spark, model
):
    ignored_labels = [(None, 1), (350, None), (999, 1), *LABELS[:9]]
    retrained_model = train_model(spark, ignored_labels + LABELS, partitions=5)
    assert all(map(np.array_equal, retrained_model, model))


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)], [(0, 1)]])
def test_scores_are_zero_unless_trained_on_both_classes(spark, labels):
    assert train_model(spark, labels).scores(pa.array(TEXTS[:2])).tolist() == [0, 0]


def test_edge_case_rows_are_scored_and_retained_with_all_columns(
    odd_docs, no_docs, model
):
    scores_df = toxicity.classify(odd_docs, model).selectExpr(
        "doc_id", "score BETWEEN 0 AND 0.5"
    )
    assert_same_rows(
        scores_df, [(doc_id, True) for doc_id, _ in corpus.make_edge_case_rows()]
    )
    assert_same_rows(toxicity.drop_toxic(odd_docs, model), odd_docs)
    assert toxicity.classify(no_docs, model).collect() == []


def compute_holdout_counts(spark, folder: str) -> tuple[int, int, int]:
    """Count true positives, predicted positives and actual positives in the holdout set."""
    scores_df = queries.toxicity_scores(spark, folder).filter("held_out")
    labelled_df = scores_df.join(read_feed(spark, folder, "labels"), "doc_id")
    return labelled_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()


def test_holdout_precision_and_recall_on_large_sample(spark, data_dir):
    true_positives, predicted_positives, actual_positives = compute_holdout_counts(
        spark, f"{data_dir}/sf0.1"
    )
    assert true_positives >= 0.9 * max(predicted_positives, actual_positives) > 0


def test_beats_all_negative_baseline_on_small_sample(spark, data_dir):
    true_positives, predicted_positives, _ = compute_holdout_counts(
        spark, f"{data_dir}/sf0.01"
    )
    assert true_positives > predicted_positives - true_positives
