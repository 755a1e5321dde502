"""Gradient-boosted regression trees for yes-or-no labels, on feature matrices that fit in memory."""

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Complete binary trees of one depth, stored level by level."""

    bias: float
    feature: np.ndarray  # trees x inner nodes
    cut: np.ndarray  # a row goes right if its feature is greater
    value: np.ndarray  # trees x leaves

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.bias)
        cells, first = np.ascontiguousarray(rows).ravel(), np.arange(len(rows)) * rows.shape[1]
        inner = self.feature.shape[1]
        for feature, cut, value in zip(self.feature, self.cut, self.value):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (cells.take(first + feature.take(node)) > cut.take(node))
            total += value.take(node - inner)
        return total


def fit_trees(
    rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 16
) -> BoostedTrees:
    """Second-order boosting of the logistic loss; splits are searched over quantile bins."""
    n, width = rows.shape
    cuts = [np.unique(np.quantile(rows[:, k], np.linspace(0, 1, bins + 1)[:-1])) for k in range(width)]
    binned = np.stack([np.searchsorted(c, rows[:, k], side="left") for k, c in enumerate(cuts)], axis=1)
    size = bins + 1
    offsets = np.arange(width) * size
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    bias = float(np.log(share / (1 - share)))
    score = np.full(n, bias)
    inner = 2**depth - 1
    feature, cut = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    value = np.zeros((trees, inner + 1))
    for t in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, bend = labels - chance, chance * (1 - chance) + 1e-6
        wide_slope, wide_bend = np.repeat(slope, width), np.repeat(bend, width)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            cell = ((node - first)[:, None] * width * size + offsets + binned).ravel()
            shape = (count, width, size)
            g = np.bincount(cell, wide_slope, count * width * size).reshape(shape).cumsum(axis=2)
            h = np.bincount(cell, wide_bend, count * width * size).reshape(shape).cumsum(axis=2)
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g**2 / (all_h + 1)
            gain[(h < 1) | (all_h - h < 1)] = 0
            best = gain.reshape(count, -1).argmax(axis=1)
            which, at = best // size, best % size
            for k in range(count):
                if gain[k, which[k], at[k]] > 1e-6:
                    feature[t, first + k], cut[t, first + k] = which[k], cuts[which[k]][min(at[k], len(cuts[which[k]]) - 1)]
            node = 2 * node + 1 + (rows[np.arange(n), feature[t, node]] > cut[t, node])
        leaf = node - inner
        value[t] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + 1)
        score += value[t, leaf]
    return BoostedTrees(bias, feature, cut, value)
