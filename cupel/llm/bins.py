"""Bin packing within one partition: best-fit decreasing, and a lower bound on the bin count."""

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np

from cupel.llm import arrays

_STAIR_STEPS = range(1, 33)


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each item, largest first, to the fullest bin it fits. Return zero-based bin ids."""
    bin_ids = np.empty(len(sizes), np.int64)
    residual_capacities: list[int] = []
    bins_by_residual: dict[int, list[int]] = defaultdict(list)
    num_bins = 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        index = bisect_left(residual_capacities, size)
        if index == len(residual_capacities):
            bin_id = num_bins
            residual = capacity
            num_bins = num_bins + 1
        else:
            residual = residual_capacities[index]
            bin_id = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residual_capacities[index]
        if not bins_by_residual[residual - size]:
            insort(residual_capacities, residual - size)
        bins_by_residual[residual - size].append(bin_id)
        bin_ids[item] = bin_id
    return bin_ids


def lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack the items.

    A dual-feasible function rescales items so that any set that fits in a bin still fits; the new
    total, in bins, is then a lower bound. This takes the best over the two families in Fekete and
    Schepers, "New classes of fast lower bounds for bin packing problems" (2001).
    """
    sizes = np.sort(sizes).astype(np.int64)
    return max(_threshold_bound(sizes, capacity), _stair_bound(sizes, capacity))


def _threshold_bound(sizes: np.ndarray, capacity: int) -> int:
    """Return the best lower bound over the threshold dual-feasible functions.

    Items below the threshold count as zero, and those above ``capacity - threshold`` as a full bin.
    """
    thresholds = np.unique(np.append(sizes[2 * sizes <= capacity], (capacity + 1) // 2))
    small_end = np.searchsorted(sizes, thresholds)
    large_start = np.searchsorted(sizes, capacity - thresholds, side="right")
    prefix_sums = arrays.sizes_to_offsets(sizes)
    totals = (
        prefix_sums[large_start]
        - prefix_sums[small_end]
        + (len(sizes) - large_start) * capacity
    )
    return -(-int(totals.max()) // capacity)


def _stair_bound(sizes: np.ndarray, capacity: int) -> int:
    """Return the best lower bound over the staircase dual-feasible functions.

    With ``k`` steps, an item of relative size ``x`` counts as ``floor((k + 1) * x) / k`` bins,
    or keeps its size if ``(k + 1) * x`` is an integer.
    """
    best_bound = 0
    for steps in _STAIR_STEPS:
        quotient, remainder = np.divmod(sizes * (steps + 1), capacity)
        total = int(np.where(remainder == 0, sizes * steps, quotient * capacity).sum())
        best_bound = max(best_bound, -(-total // (steps * capacity)))
    return best_bound
