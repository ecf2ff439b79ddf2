"""Gradient-boosted decision trees on histograms, for a few numeric features.

Feature values are cut into at most 64 bins once; each split is then chosen
from sums per bin. Trees are complete binary trees of one depth, kept as flat
arrays, so a batch of rows walks all trees at once with array lookups.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class BoostedTrees:
    feature: np.ndarray  # (trees, inner nodes); children of node i are 2i+1 and 2i+2
    threshold: np.ndarray  # (trees, inner nodes); larger values go right
    leaf: np.ndarray  # (trees, leaves), in log-odds
    base: float

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(rows), self.base)
        if not len(self.feature):
            return 1 / (1 + np.exp(-total))
        trees = np.arange(len(self.feature))[None, :]
        inner = self.feature.shape[1]
        for low in range(0, len(rows), 2048):
            part = rows[low : low + 2048]
            at = np.zeros((len(part), len(self.feature)), dtype=np.int64)
            for _ in range(int(np.log2(inner + 1))):
                value = np.take_along_axis(part, self.feature[trees, at], axis=1)
                at = 2 * at + 1 + (value > self.threshold[trees, at])
            total[low : low + 2048] += self.leaf[trees, at - inner].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def train(
    rows: np.ndarray,
    labels: np.ndarray,
    trees: int = 80,
    depth: int = 4,
    rate: float = 0.15,
    min_rows: int = 20,
    l2: float = 1.0,
) -> BoostedTrees:
    """Fit trees to 0/1 labels by logistic loss. No rows: every probability is one half."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    base, inner = float(np.log(share / (1 - share))), 2**depth - 1
    if not len(rows):
        return BoostedTrees(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)), base)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, rows.T)], axis=1)
    score, found = np.full(len(rows), base), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        tree = _grow(binned, edges, labels - p, p * (1 - p), depth, min_rows, l2)
        feature, threshold, leaf, at = tree
        score += rate * leaf[at]
        found.append((feature, threshold, rate * leaf))
    return BoostedTrees(*(np.stack(x) for x in zip(*found)), base)


def _grow(binned, edges, gradient, weight, depth, min_rows, l2):
    """One tree, level by level: its arrays and the leaf of every row."""
    inner = 2**depth - 1
    feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
    at = np.zeros(len(binned), np.int64)
    for level in range(depth):
        nodes, first = 2**level, 2**level - 1
        gain = np.full((nodes, binned.shape[1], BINS), -np.inf)
        for k in range(binned.shape[1]):
            cell = at * BINS + binned[:, k]
            g, h, n = (
                np.bincount(cell, w, nodes * BINS).reshape(nodes, BINS).cumsum(axis=1) for w in (gradient, weight, None)
            )
            value = g**2 / (h + l2) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + l2) - g[:, -1:] ** 2 / (h[:, -1:] + l2)
            gain[:, k] = np.where((n >= min_rows) & (n[:, -1:] - n >= min_rows), value, -np.inf)
            gain[:, k, len(edges[k]) :] = -np.inf
        best = gain.reshape(nodes, -1).argmax(axis=1)
        cut = np.full(nodes, BINS)
        for node in range(nodes):
            k, b = divmod(int(best[node]), BINS)
            if gain[node, k, b] > 1e-6:
                feature[first + node], threshold[first + node], cut[node] = k, edges[k][b], b
        at = 2 * at + (binned[np.arange(len(binned)), feature[first + at]] > cut[at])
    g, h = (np.bincount(at, w, inner + 1) for w in (gradient, weight))
    return feature, threshold, g / (h + l2), at
