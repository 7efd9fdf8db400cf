"""Gradient-boosted trees for a 0/1 label, on numpy arrays.

Meant for training sets of up to some hundred thousand rows that one process
fits; predictions run on whole columns.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass
class Trees:
    """Complete binary trees: feature and cut of each inner node, leaf values."""
    base: float
    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def __call__(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        depth = int(np.log2(self.leaves.shape[1]))
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves):
            node = np.zeros(len(x), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (x[rows, features[node]] > cuts[node])
            total += leaves[node - len(features)]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 4,
        rate: float = 0.3) -> Trees:
    """Boosted trees on the log loss with histogram splits."""
    n, d = x.shape
    edges = [np.unique(np.quantile(x[:, j], np.arange(1, BINS) / BINS, method="lower"))
             for j in range(d)]
    bins = np.stack([np.searchsorted(e, x[:, j], "left") for j, e in enumerate(edges)])
    share = (y.sum() + 0.5) / (n + 1)
    base = float(np.log(share / (1 - share)))
    inner = 2**depth - 1
    model = Trees(base, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf),
                  np.zeros((trees, inner + 1)))
    total = np.full(n, base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, weight = y - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-6)
            for j in range(d):
                key = (node - first) * BINS + bins[j]
                g, w = (np.cumsum(np.bincount(key, v, width * BINS).reshape(width, BINS), axis=1)
                        for v in (slope, weight))
                all_g, all_w = g[:, -1:], w[:, -1:]
                gain = g**2 / (w + 1) + (all_g - g)**2 / (all_w - w + 1) - all_g**2 / (all_w + 1)
                gain[:, len(edges[j]):] = 0
                at = np.argmax(gain, axis=1)
                value = gain[np.arange(width), at]
                for k in np.flatnonzero(value > best):
                    best[k] = value[k]
                    model.features[t, first + k], model.cuts[t, first + k] = j, edges[j][at[k]]
            node = 2 * node + 1 + (x[np.arange(n), model.features[t, node]] > model.cuts[t, node])
        leaf = node - inner
        g, w = (np.bincount(leaf, v, inner + 1) for v in (slope, weight))
        model.leaves[t] = rate * g / (w + 1)
        total += model.leaves[t, leaf]
    return model
