"""A toxicity classifier: FTRL-proximal logistic regression over hashed n-grams and skip-grams."""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.llm import arrays, grams
from cupel.llm.arrays import Batches
from cupel.llm.documents import select_keyed_texts, text_or_empty
from cupel.llm.ftrl import Example, Ftrl, logistic

THRESHOLD = 0.5

_BIAS, _BIAS_VALUE = -1, 3.0
_LEAST_LOG_RATIO, _TYPICAL_LOG_RATIO = 0.5, 3.0
_FILTER_BITS = 20


class Model(NamedTuple):
    """A trained model: sorted hashes of the nonzero-weight features, their weights, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        prefix_filter = np.zeros(2**_FILTER_BITS, bool)
        prefix_filter[self.features >> (32 - _FILTER_BITS)] = True
        margins = np.full(len(texts), self.bias)
        ngrams = grams.Grams(texts)
        for text_ids, hashes in ngrams.hashed():
            candidates = np.flatnonzero(prefix_filter[hashes >> (32 - _FILTER_BITS)])
            indices = np.searchsorted(self.features[:-1], hashes[candidates])
            is_found = self.features[indices] == hashes[candidates]
            hits, counts = np.unique_counts(
                text_ids[candidates[is_found]] << 32 | indices[is_found]
            )
            weights = self.weights[hits.astype(np.uint32)]
            np.add.at(
                margins, hits >> 32, weights * ngrams.strengths(hits >> 32, counts)
            )
        return logistic(margins)


def train(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_class: int = 8_000,
    max_features: int = 24_000_000,
    learner: Ftrl = Ftrl(),
) -> Model:
    """Train a model using ``labels``, which has the columns ``doc_id`` and ``toxic`` (0 or 1).

    FTRL processes examples sequentially, so the model is fitted in a single task on a bounded
    sample: at most ``examples_per_class`` documents per label, selected and ordered by a hash of
    their id, up to ``max_features`` features in total. Features are extracted from the text only.

    Null labels and labels without a matching document are ignored; conflicting labels resolve to
    toxic. Training requires examples of both classes; otherwise every text scores 0.
    """
    resolved_labels_df = (
        labels.selectExpr("bigint(doc_id) AS doc_id", "int(toxic) AS toxic")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sort_key = F.xxhash64("doc_id")
    clean_df, toxic_df = (
        resolved_labels_df.filter(F.col("toxic") == label)
        .orderBy(sort_key)
        .limit(examples_per_class)
        for label in (0, 1)
    )
    coefficients = (
        select_keyed_texts(docs)
        .join(F.broadcast(clean_df.union(toxic_df)), "doc_id")
        .select(F.xxhash64(sort_key, "_variant").alias("turn"), "toxic", "text")
        .mapInArrow(
            _featurize, "turn bigint, toxic int, features binary, strengths binary"
        )
        .repartition(1)
        .sortWithinPartitions("turn")
        .mapInArrow(
            partial(_fit, learner, max_features), "feature bigint, weight double"
        )
        .toArrow()
    )
    features = coefficients["feature"].to_numpy()
    weights = coefficients["weight"].to_numpy()
    is_ngram = features != _BIAS
    bias = weights[~is_ngram].item() if len(coefficients) else -np.inf
    return Model(features[is_ngram].astype(np.uint32), weights[is_ngram], bias)


def score(spark: SparkSession, model: Model) -> Column:
    """Return a column of toxicity scores from 0 to 1. Null or empty text is scored by the bias only."""
    broadcast_model = spark.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Model(*broadcast_model.value)
        for texts in batches:
            score_chunks = [
                scorer.scores(texts[row_slice])
                for row_slice in arrays.slice_bounds(texts)
            ]
            yield pa.array(np.concatenate([[], *score_chunks]))

    return toxicity(text_or_empty())


def classify(docs: DataFrame, model: Model) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if the score is at least 0.5) per row."""
    scored_df = docs.select("doc_id", score(docs.sparkSession, model).alias("score"))
    return scored_df.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: Model) -> DataFrame:
    """Filter out rows classified as toxic, preserving all columns. Requires no shuffle."""
    return docs.filter(score(docs.sparkSession, model) < THRESHOLD)


def _featurize(batches: Batches) -> Batches:
    for batch in arrays.slice_batches(batches):
        ngrams = grams.Grams(batch["text"])
        text_feature_keys = np.concatenate(
            [text_ids << 32 | hashes for text_ids, hashes in ngrams.hashed()]
        )
        text_feature_keys, counts = np.unique_counts(text_feature_keys)
        offsets = np.searchsorted(text_feature_keys, np.arange(len(batch) + 1) << 32)
        feature_values = ngrams.strengths(text_feature_keys >> 32, counts)
        yield arrays.append_columns(
            batch.drop_columns("text"),
            features=arrays.as_binary(offsets, text_feature_keys.astype("<u4")),
            strengths=arrays.as_binary(offsets, feature_values.astype("<f2")),
        )


def _fit(learner: Ftrl, max_features: int, batches: Batches) -> Batches:
    examples = _read_examples(batches, max_features)
    if len({example.label for example in examples}) < 2:
        return
    features, scales = _select_features(examples)
    # Model the bias as an extra, final feature that is present in every example.
    scales = np.append(scales, _BIAS_VALUE)

    def project_and_scale(example: Example) -> Example:
        indices, is_selected = _lookup_feature_indices(features, example.coordinates)
        indices = np.append(indices, len(features))
        values = scales[indices] * np.append(example.values[is_selected], 1)
        return Example(indices, values, example.label)

    weights = learner.fit(list(map(project_and_scale, examples)), len(scales)) * scales
    features = np.append(features, _BIAS)
    keep_mask = (weights != 0) | (features == _BIAS)
    yield pa.record_batch(
        {"feature": features[keep_mask], "weight": weights[keep_mask]}
    )


def _read_examples(batches: Batches, max_features: int) -> list[Example]:
    examples = []
    for batch in batches:
        for label, packed_hashes, packed_values in zip(
            batch["toxic"], batch["features"], batch["strengths"]
        ):
            hashes = np.frombuffer(packed_hashes.as_py(), "<u4")
            if len(hashes) <= max_features:
                max_features -= len(hashes)
                values = np.frombuffer(packed_values.as_py(), "<f2")
                examples.append(Example(hashes, values, label.as_py()))
    return examples


def _select_features(examples: list[Example]) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams significantly overrepresented in toxic texts, and a scale for each.

    N-grams associated with clean texts are never selected, so benign words cannot offset toxic
    ones. The scale is the log-count ratio of Wang and Manning, "Baselines and Bigrams" (ACL 2012).
    """
    clean_hashes, toxic_hashes = (
        [ex.coordinates for ex in examples if ex.label == label] for label in (0, 1)
    )
    features, toxic_counts = np.unique_counts(np.concatenate(toxic_hashes))
    clean_counts = np.zeros(len(features), np.int32)
    for hashes in clean_hashes:
        clean_counts[_lookup_feature_indices(features, hashes)[0]] += 1
    toxic_prior = (toxic_counts.sum() + 1) / (
        sum(map(len, clean_hashes + toxic_hashes)) + 2
    )
    is_repeated = toxic_counts > 1
    features = features[is_repeated]
    toxic_counts = toxic_counts[is_repeated]
    clean_counts = clean_counts[is_repeated]

    total_counts = toxic_counts + clean_counts
    log_likelihood_ratio = toxic_counts * np.log(
        toxic_counts / (total_counts * toxic_prior)
    )
    log_likelihood_ratio += clean_counts * np.log(
        np.maximum(clean_counts, 1) / (total_counts * (1 - toxic_prior))
    )
    log_count_ratio = np.log(
        (toxic_counts / toxic_prior + 1) / (clean_counts / (1 - toxic_prior) + 1)
    )
    is_selected = (log_count_ratio > _LEAST_LOG_RATIO) & (
        log_likelihood_ratio >= grams.least_evidence(features)
    )
    return features[is_selected], log_count_ratio[is_selected] / _TYPICAL_LOG_RATIO


def _lookup_feature_indices(
    features: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matching hashes in sorted ``features``, and a mask of which matched."""
    indices = np.searchsorted(features, hashes)
    is_found = indices < len(features)
    is_found[is_found] = features[indices[is_found]] == hashes[is_found]
    return indices[is_found], is_found
