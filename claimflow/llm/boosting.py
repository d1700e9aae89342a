"""Histogram gradient-boosted trees for a binary label, stored as flat arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

TREES = 80
DEPTH = 4
BINS = 64
LEARNING_RATE = 0.15
L2 = 1.0
MIN_LEAF_WEIGHT = 1.0


class Forest(NamedTuple):
    """Complete binary trees; node ``i`` has the children ``2 i + 1`` and ``2 i + 2``."""

    prior: float
    features: np.ndarray  # trees x inner nodes
    thresholds: np.ndarray  # trees x inner nodes; a larger value goes right
    leaves: np.ndarray  # trees x leaves

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``, all rows walking a tree together."""
        total, rows = np.full(len(x), self.prior), np.arange(len(x))
        inner = self.features.shape[1]
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(x), np.int64)
            for _ in range(int(np.log2(inner + 1))):
                node = 2 * node + 1 + (x[rows, features[node]] > thresholds[node])
            total += leaves[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray) -> Forest:
    """Fit to rows ``x`` and labels ``y`` (0 or 1). Without rows every prediction is 0.5."""
    n, width = x.shape
    inner, leaves = 2**DEPTH - 1, 2**DEPTH
    rate = (y.sum() + 1) / (n + 2)
    prior = float(np.log(rate / (1 - rate)))
    features, thresholds = np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf)
    values = np.zeros((TREES, leaves))
    if not n or y.min() == y.max():
        return Forest(prior, features, thresholds, values)

    cuts = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0, method="lower")
    binned = np.stack([np.searchsorted(cuts[:, f], x[:, f]) for f in range(width)], axis=1)
    slots = binned + np.arange(width) * BINS
    score, rows = np.full(n, prior), np.arange(n)
    for t in range(TREES):
        p = 1 / (1 + np.exp(-score))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(DEPTH):
            first, nodes = 2**level - 1, 2**level
            cell = ((node - first)[:, None] * (width * BINS) + slots).ravel()
            shape = (nodes, width, BINS)
            g = np.bincount(cell, np.repeat(gradient, width), nodes * width * BINS).reshape(shape).cumsum(axis=2)
            h = np.bincount(cell, np.repeat(weight, width), nodes * width * BINS).reshape(shape).cumsum(axis=2)
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + L2) + (all_g - g) ** 2 / (all_h - h + L2) - all_g**2 / (all_h + L2)
            gain[(h < MIN_LEAF_WEIGHT) | (all_h - h < MIN_LEAF_WEIGHT)] = 0
            best = gain.reshape(nodes, -1).argmax(axis=1)
            feature, cut = best // BINS, best % BINS
            splits = (gain.reshape(nodes, -1).max(axis=1) > 1e-9) & (cut < BINS - 1)
            at = slice(first, first + nodes)
            features[t, at] = feature
            thresholds[t, at] = np.where(splits, cuts[np.minimum(cut, BINS - 2), feature], np.inf)
            node = 2 * node + 1 + (x[rows, features[t, node]] > thresholds[t, node])
        leaf = node - inner
        g, h = np.bincount(leaf, gradient, leaves), np.bincount(leaf, weight, leaves)
        values[t] = LEARNING_RATE * g / (h + L2)
        score += values[t, leaf]
    return Forest(prior, features, thresholds, values)
