"""Flatten a partition's edges into star graphs. Runs inside a task, in bounded memory."""

from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa

# At Spark's default Arrow batch size this is two million edges, or about 200 MB of working memory.
BATCHES_AT_ONCE = 200


def flatten(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each node to the lowest node in its component, within each chunk of batches.

    Preserves connectivity and never increases the edge count.
    """
    for chunk in batched(batches, BATCHES_AT_ONCE):
        edges = pa.Table.from_batches(chunk)
        endpoints = np.concatenate([edges["high"].to_numpy(), edges["low"].to_numpy()])
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = nodes[_find_roots(node_indices.reshape(2, -1), len(nodes))]
        is_leaf = nodes != roots
        yield pa.record_batch({"high": nodes[is_leaf], "low": roots[is_leaf]})


def _find_roots(endpoints: np.ndarray, node_count: int) -> np.ndarray:
    """Return the lowest index in each node's component, using union-find with path compression."""
    parents = np.arange(node_count)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
    return parents
