"""Gradient-boosted trees over histogram bins, small enough to train on one machine.

Training takes a bounded sample. A trained forest is a handful of flat arrays, so tasks
score whole columns of rows with numpy, one tree level at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass(frozen=True)
class Forest:
    """Complete binary trees of equal depth. Node k of a tree has children 2k+1 and
    2k+2; a row goes right where its feature is over the node's threshold."""

    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray
    leaf: np.ndarray  # trees x leaves, in log odds
    start: float

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row."""
        total = np.full(len(rows), self.start)
        each = np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < inner:  # all rows are at the same depth
                node = 2 * node + 1 + (rows[each, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def train(
    rows: np.ndarray, target: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.15,
    min_rows: int = 20, penalty: float = 1.0,
) -> Forest:
    """Fit class probabilities; `target` holds 0 and 1. Without rows, or with one class
    only, the forest gives a constant (0.5 without rows)."""
    n, width = rows.shape
    share = (target.sum() + 1) / (n + 2)
    start = float(np.log(share / (1 - share)))
    inner, leaves = (1 << depth) - 1, 1 << depth
    features = np.zeros((trees, inner), np.int64)
    thresholds = np.full((trees, inner), np.inf)
    values = np.zeros((trees, leaves))
    if n == 0 or target.min() == target.max():
        return Forest(features[:0], thresholds[:0], values[:0], start)
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in rows.T]
    binned = np.stack([np.searchsorted(c, x) for c, x in zip(cuts, rows.T, strict=True)])
    total = np.full(n, start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = target - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, many = (1 << level) - 1, 1 << level
            local = node - first
            best = np.full(many, 1e-6)
            for f in range(width):
                at = local * BINS + binned[f]
                g, h, c = (
                    np.bincount(at, w, many * BINS).reshape(many, BINS).cumsum(1)
                    for w in (slope, bend, None)
                )
                gain = g**2 / (h + penalty) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + penalty)
                gain -= g[:, -1:] ** 2 / (h[:, -1:] + penalty)
                gain[(c < min_rows) | (c[:, -1:] - c < min_rows)] = 0
                gain = gain[:, : len(cuts[f])]
                if not gain.shape[1]:
                    continue
                top = gain.argmax(1)
                better = gain[np.arange(many), top] > best
                best[better] = gain[np.arange(many), top][better]
                features[t, first : first + many][better] = f
                thresholds[t, first : first + many][better] = cuts[f][top[better]]
            node = 2 * node + 1 + (rows[np.arange(n), features[t, node]] > thresholds[t, node])
        node -= inner
        g, h = np.bincount(node, slope, leaves), np.bincount(node, bend, leaves)
        values[t] = rate * g / (h + penalty)
        total += values[t][node]
    return Forest(features, thresholds, values, start)
