"""A forest of BK-trees over 64-bit fingerprints, stored in flat arrays.

A node has at most one child for each Hamming distance to it (Burkhard and Keller, 1973). By the
triangle inequality, a search at distance ``d`` from a node need only follow its edges labelled
``d - radius`` to ``d + radius``.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

from cupel.llm import arrays

_DISTANCES = 65


class Forest(NamedTuple):
    """One BK-tree per bucket.

    ``edges`` is sorted, and ``nodes[i]`` is the fingerprint that ``edges[i]`` points to. An edge is
    encoded as ``parent * 65 + distance``. Root edges are negative and encode the bucket id.
    """

    edges: np.ndarray
    nodes: np.ndarray

    @classmethod
    def grow(cls, buckets: np.ndarray, fingerprints: np.ndarray) -> Self:
        """Build the forest by bulk-inserting all fingerprints, one tree level at a time."""
        edges, nodes, num_nodes = [], [], 0
        pending_edges = _root_edges(buckets)
        while len(pending_edges):
            level_edges, first_idx, inverse = np.unique(
                pending_edges, return_index=True, return_inverse=True
            )
            edges.append(level_edges)
            nodes.append(fingerprints[first_idx])
            distance = _hamming_distance(fingerprints, nodes[-1][inverse])
            pending_edges = ((num_nodes + inverse) * _DISTANCES + distance)[
                distance > 0
            ]
            fingerprints = fingerprints[distance > 0]
            num_nodes = num_nodes + len(level_edges)
        return cls(np.concatenate(edges), np.concatenate(nodes))

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialize a forest produced by :meth:`to_bytes`."""
        return cls(*np.frombuffer(data, "<i8").reshape(2, -1))

    def to_bytes(self) -> bytes:
        """Serialize the forest using 16 bytes per node."""
        return np.stack(self).astype("<i8").tobytes()

    def search(
        self, buckets: np.ndarray, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield queries and their same-bucket matches within ``radius``, one tree level at a time."""
        min_edges = max_edges = _root_edges(buckets)
        while len(queries):
            starts = np.searchsorted(self.edges, min_edges)
            child_counts = np.searchsorted(self.edges, max_edges, side="right") - starts
            node_idx = arrays.concat_ranges(starts, child_counts)
            queries = np.repeat(queries, child_counts)
            distance = _hamming_distance(queries, self.nodes[node_idx])
            yield queries[distance <= radius], self.nodes[node_idx[distance <= radius]]
            min_edges = node_idx * _DISTANCES + np.maximum(distance - radius, 0)
            max_edges = node_idx * _DISTANCES + np.minimum(
                distance + radius, _DISTANCES - 1
            )


def _root_edges(buckets: np.ndarray) -> np.ndarray:
    return buckets | np.iinfo(np.int64).min


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
