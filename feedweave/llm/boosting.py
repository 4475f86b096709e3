"""Gradient-boosted trees on histograms, in NumPy.

Features are put into bins once.  Each tree grows level by level from
histograms of the gradients, and all trees are complete binary trees stored in
arrays: children of node i are 2i+1 and 2i+2.  Scoring walks all trees for all
rows at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """A fitted model; ``feature`` and ``bound`` have a row for each tree."""

    edges: np.ndarray
    feature: np.ndarray
    bound: np.ndarray
    leaves: np.ndarray
    prior: float

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        total = np.full(len(rows), self.prior)
        if len(self.feature):
            binned = to_bins(rows, self.edges)
            node = np.zeros((len(rows), len(self.feature)), np.int64)
            trees, at = np.arange(len(self.feature)), np.arange(len(rows))[:, None]
            for _ in range(int(np.log2(self.leaves.shape[1]))):
                node = 2 * node + 1 + (binned[at, self.feature[trees, node]] > self.bound[trees, node])
            total += self.leaves[trees, node - self.feature.shape[1]].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def to_bins(rows: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The bin of each value: how many of its feature's edges lie below it."""
    return np.stack([np.searchsorted(e, x) for e, x in zip(edges, rows.T, strict=True)], axis=1)


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
        bins: int = 64, ridge: float = 1.0) -> BoostedTrees:
    """Fit trees to 0/1 labels by logistic loss.

    Without rows the model gives 0.5; with one label only, nearly that label.
    """
    inner, n_features = 2**depth - 1, rows.shape[1]
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    prior = float(np.log(share / (1 - share)))
    if not len(labels) or labels.min() == labels.max():
        return BoostedTrees(np.zeros((n_features, bins - 1)), np.zeros((0, inner), np.int64),
                            np.zeros((0, inner), np.int64), np.zeros((0, inner + 1)), prior)
    edges = np.quantile(rows, np.arange(1, bins) / bins, axis=0).T
    binned = to_bins(rows, edges)
    flat = binned + np.arange(n_features) * bins
    score = np.full(len(rows), prior)
    features, bounds, leaves = (np.zeros((trees, n), t) for n, t in ((inner, np.int64), (inner, np.int64), (inner + 1, float)))
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-score))
        gradient, weight = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            slots = ((node - first)[:, None] * (n_features * bins) + flat).ravel()
            sums = [np.bincount(slots, np.repeat(x, n_features), width * n_features * bins)
                    .reshape(width, n_features, bins).cumsum(axis=2) for x in (gradient, weight)]
            (g, h), (g_all, h_all) = sums, (x[:, :, -1:] for x in sums)
            gain = g**2 / (h + ridge) + (g_all - g)**2 / (h_all - h + ridge)
            best = gain[:, :, :-1].reshape(width, -1).argmax(axis=1)
            here = slice(first, first + width)
            features[tree, here], bounds[tree, here] = np.divmod(best, bins - 1)
            node = 2 * node + 1 + (binned[np.arange(len(rows)), features[tree, node]] > bounds[tree, node])
        leaf = node - inner
        g, h = (np.bincount(leaf, x, inner + 1) for x in (gradient, weight))
        leaves[tree] = rate * g / (h + ridge)
        score += leaves[tree, leaf]
    return BoostedTrees(edges, features, bounds, leaves, prior)
