"""FTRL-proximal logistic regression on sparse examples.

The update follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (KDD 2013).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Example(NamedTuple):
    """A sparse training example: distinct feature indices, their values, and a 0 or 1 label."""

    coordinates: np.ndarray
    values: np.ndarray
    label: int


@dataclass(frozen=True)
class Ftrl:
    """FTRL-proximal optimizer with per-coordinate learning rates.

    A coordinate's learning rate is ``alpha / (beta + sqrt(n))``, where ``n`` is its sum of squared
    gradients. Its weight is exactly zero unless ``z``, its sum of adjusted gradients, exceeds
    ``l1`` in magnitude.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 0.5
    l2: float = 0.0
    epochs: int = 5

    def fit(self, examples: Sequence[Example], num_features: int) -> np.ndarray:
        """Train on the examples and return the weight of each feature."""
        z = np.zeros(num_features)
        n = np.zeros(num_features)
        for _ in range(self.epochs):
            for indices, values, label in examples:
                z_i, n_i = z[indices], n[indices]
                weights = self._weights(z_i, n_i)
                gradient = (logistic((weights * values).sum()) - label) * values
                n[indices] = updated_n_i = n_i + gradient**2
                sigma = (np.sqrt(updated_n_i) - np.sqrt(n_i)) / self.alpha
                z[indices] = z_i + gradient - sigma * weights
        return self._weights(z, n)

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


def logistic(margin: np.ndarray) -> np.ndarray:
    """Convert a margin to a probability using a sigmoid that avoids overflow."""
    return np.exp(-np.logaddexp(0, -margin))
