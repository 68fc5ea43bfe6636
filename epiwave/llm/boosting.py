"""Gradient-boosted decision trees for two classes, small enough to travel with a job."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Logistic boosting over binned features; each tree is a full binary tree stored by level."""

    def __init__(self, trees: int = 40, depth: int = 4, rate: float = 0.3, bins: int = 32, smooth: float = 1.0):
        self.trees, self.depth, self.rate, self.bins, self.smooth = trees, depth, rate, bins, smooth

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        edges = [np.unique(np.quantile(column, np.linspace(0, 1, self.bins + 1)[1:-1])) for column in x.T]
        binned = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T, strict=True)], 1)
        features, rows = x.shape[1], len(x)
        share = np.clip(y.mean(), 0.01, 0.99)
        self.start = float(np.log(share / (1 - share)))
        score, self.built = np.full(rows, self.start), []
        for _ in range(self.trees):
            p = 1 / (1 + np.exp(-score))
            slope, bend = y - p, p * (1 - p)
            at, levels = np.zeros(rows, np.int64), []
            for level in range(self.depth):
                nodes = 1 << level
                best = np.full(nodes, -np.inf)
                chosen, cut = np.zeros(nodes, np.int64), np.full(nodes, np.inf)
                for f in range(features):
                    if not len(edges[f]):
                        continue
                    cell = at * (self.bins + 1) + binned[:, f]
                    g, h = (np.bincount(cell, v, nodes * (self.bins + 1)).reshape(nodes, -1).cumsum(1) for v in (slope, bend))
                    gain = (g ** 2 / (h + self.smooth) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + self.smooth))[:, :len(edges[f])]
                    top = gain.argmax(1)
                    better = gain[np.arange(nodes), top] > best + 1e-9
                    best[better], chosen[better], cut[better] = gain[np.arange(nodes), top][better], f, edges[f][top][better]
                levels.append((chosen, cut))
                at = at * 2 + (x[np.arange(rows), chosen[at]] > cut[at])
            leaves = 1 << self.depth
            value = self.rate * np.bincount(at, slope, leaves) / (np.bincount(at, bend, leaves) + self.smooth)
            self.built.append((levels, value))
            score += value[at]
        return self

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        rows, out = np.arange(len(x)), np.full(len(x), self.start)
        for levels, value in self.built:
            at = np.zeros(len(x), np.int64)
            for chosen, cut in levels:
                at = at * 2 + (x[rows, chosen[at]] > cut[at])
            out += value[at]
        return out
