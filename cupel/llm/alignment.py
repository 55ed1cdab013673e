"""Longest common subsequence (LCS) of two arrays in linear memory (Hirschberg, CACM 1975)."""

import numpy as np


def longest_common_subsequence(
    left: np.ndarray, right: np.ndarray
) -> tuple[list[int], list[int]]:
    """Return the indices in each array of one longest common subsequence."""
    common_values = set(left.tolist()) & set(right.tolist())
    if not common_values:
        return [], []
    stack = [
        tuple(
            np.flatnonzero(np.isin(side, list(common_values))) for side in (left, right)
        )
    ]
    matches = []
    while stack:
        left_idx, right_idx = stack.pop()
        # A common prefix or suffix is always part of some optimal alignment.
        for _ in ("start", "end"):
            min_len = min(len(left_idx), len(right_idx))
            prefix_len = np.argmin(
                np.append(left[left_idx[:min_len]] == right[right_idx[:min_len]], False)
            )
            matches += zip(
                left_idx[:prefix_len].tolist(), right_idx[:prefix_len].tolist()
            )
            left_idx = left_idx[prefix_len:][::-1]
            right_idx = right_idx[prefix_len:][::-1]
        if len(left_idx) == 1:
            matches += zip(
                left_idx.tolist(),
                right_idx[right[right_idx] == left[left_idx]].tolist(),
            )
        elif len(left_idx) and len(right_idx):
            mid = len(left_idx) // 2
            forward_lengths = _lcs_prefix_lengths(
                left[left_idx[:mid]], right[right_idx]
            )
            backward_lengths = _lcs_prefix_lengths(
                left[left_idx[mid:]][::-1], right[right_idx][::-1]
            )
            split = np.argmax(forward_lengths + backward_lengths[::-1])
            stack += [
                (left_idx[:mid], right_idx[:split]),
                (left_idx[mid:], right_idx[split:]),
            ]
    return sorted(i for i, _ in matches), sorted(j for _, j in matches)


def _lcs_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for value in left:
        matched = lengths[:-1] + (right == value)
        lengths[1:] = np.maximum.accumulate(np.maximum(lengths[1:], matched))
    return lengths
