"""Linear support vector machines over rows of a numpy matrix."""

from __future__ import annotations

from itertools import combinations

import numpy as np

BIAS = 1.0


def fit_svm(rows: np.ndarray, signs: np.ndarray, cost: float = 10.0, epochs: int = 30, seed: int = 7) -> np.ndarray:
    """Weights, the last of them for a constant, that separate signs 1 and -1 with a wide margin.

    Minimizes the L2-regularized squared hinge loss by dual coordinate descent.
    """
    rows = np.hstack([rows, np.full((len(rows), 1), BIAS, rows.dtype)]).astype(np.float64)
    weights, alphas = np.zeros(rows.shape[1]), np.zeros(len(rows))
    ridge = 1 / (2 * cost)
    curvature = (rows**2).sum(axis=1) + ridge
    order = np.random.default_rng(seed)
    for _ in range(epochs):
        largest = 0.0
        for i in order.permutation(len(rows)):
            gradient = signs[i] * (rows[i] @ weights) - 1 + ridge * alphas[i]
            step = max(-alphas[i], -gradient / curvature[i])
            if step:
                alphas[i] += step
                weights += step * signs[i] * rows[i]
                largest = max(largest, abs(step))
        if largest < 1e-3:
            break
    return weights


class OneVersusOne:
    """Chooses among labels by votes of one machine for each pair of labels."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray):
        self.labels = sorted(set(labels))
        self.pairs = list(combinations(range(len(self.labels)), 2))
        self.weights = np.zeros((rows.shape[1] + 1, len(self.pairs)))
        for k, (a, b) in enumerate(self.pairs):
            of_pair = np.isin(labels, [self.labels[a], self.labels[b]])
            self.weights[:, k] = fit_svm(rows[of_pair], np.where(labels[of_pair] == self.labels[a], 1, -1))

    def choose(self, row: np.ndarray) -> tuple[str, float]:
        """The label with most votes, ties by summed margin, and its smallest margin against another."""
        margins = row @ self.weights[:-1] + BIAS * self.weights[-1]
        votes, sums = np.zeros(len(self.labels)), np.zeros(len(self.labels))
        least = np.full(len(self.labels), np.inf)
        for (a, b), margin in zip(self.pairs, margins):
            votes[a if margin > 0 else b] += 1
            for label, own in ((a, margin), (b, -margin)):
                sums[label] += own
                least[label] = min(least[label], own)
        best = max(range(len(self.labels)), key=lambda i: (votes[i], sums[i]))
        return self.labels[best], float(least[best])
