"""An inverted index over one shard of vectors, with term-at-a-time scoring."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cupel.llm import arrays

# A posting list covering at least this fraction of its shard is cheaper to score as a dense array.
_DENSITY_THRESHOLD = 0.25


class Postings(NamedTuple):
    """A posting list: the row indices of the vectors containing a term, and their term weights."""

    rows: np.ndarray
    weights: np.ndarray


def build_postings(vectors: pa.ListArray) -> Iterator[tuple[int, Postings]]:
    """Yield each term and its posting list from vectors of ``(term, weight)`` entries."""
    terms, weights = map(np.asarray, vectors.flatten().flatten())
    rows = arrays.offsets_to_group_ids(vectors.offsets.to_numpy())
    order = np.argsort(terms, kind="stable")
    for entries in np.split(order, arrays.run_starts(terms[order]))[1:]:
        yield terms[entries[0]].item(), Postings(rows[entries], weights[entries])


class InvertedIndex:
    """Maps each term in a set of vectors to a sparse or dense posting list."""

    def __init__(self, vectors: pa.ListArray) -> None:
        self._size = len(vectors)
        self._sparse: dict[int, Postings] = {}
        self._dense: dict[int, np.ndarray] = {}
        for term, postings in build_postings(vectors):
            if len(postings.rows) < _DENSITY_THRESHOLD * self._size:
                self._sparse[term] = postings
            else:
                self._dense[term] = np.zeros(self._size, np.int64)
                self._dense[term][postings.rows] = postings.weights

    def scores(self, queries: pa.ListArray) -> np.ndarray:
        """Return a dense query-by-vector matrix of inner products, accumulated term by term."""
        scores = np.zeros((len(queries), self._size), np.int64)
        for term, query_postings in build_postings(queries):
            if term in self._dense:
                scores[query_postings.rows] += np.outer(
                    query_postings.weights, self._dense[term]
                )
            elif postings := self._sparse.get(term):
                indices = np.ix_(query_postings.rows, postings.rows)
                scores[indices] += np.outer(query_postings.weights, postings.weights)
        return scores


def top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top ``k`` scores.

    Results are not sorted by score. Ties are broken by the lowest column index.
    """
    k = min(k, scores.shape[1])
    threshold = np.partition(scores, -k, axis=1)[:, [-k]]
    above = scores > threshold
    tied = scores == threshold
    remaining_slots = k - above.sum(axis=1, keepdims=True)
    return np.nonzero(above | tied & (tied.cumsum(axis=1) <= remaining_slots))
