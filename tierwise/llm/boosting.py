"""Gradient-boosted trees as flat node arrays, with monotonic constraints.

Training works on a bounded sample held in memory; scoring walks all rows through
the node arrays at once, one numpy step per tree level.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostConfig:
    trees: int = 40
    depth: int = 3
    rate: float = 0.2
    bins: int = 64
    min_weight: float = 1.0
    ridge: float = 1.0


@dataclass(frozen=True)
class TreeModel:
    """All trees as rows of node arrays. A node's children are ``2i + 1`` (feature
    at most the threshold) and ``2i + 2``; a leaf sends rows to its left child,
    which repeats its value."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float
    depth: int
    rate: float

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of each row of ``x``."""
        rows = np.arange(len(x))
        total = np.full(len(x), self.base)
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += self.rate * value[node]
        return total

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(x), -50, 50)))


def _best_split(codes, grad, hess, rows, bounds, signs, config):
    """The split of ``rows`` with the highest gain that keeps the leaf values in
    the order its feature's sign asks for; ``None`` if no split gains."""

    def leaf(g, h):
        return np.clip(g / (h + config.ridge), *bounds)

    def gain(g, h, w):
        return g * w - 0.5 * (h + config.ridge) * w * w

    g_all, h_all = grad[rows].sum(), hess[rows].sum()
    best = (gain(g_all, h_all, leaf(g_all, h_all)) + 1e-6, None)
    for f in range(codes.shape[1]):
        bins = codes[rows, f]
        g = np.bincount(bins, grad[rows], config.bins).cumsum()[:-1]
        h = np.bincount(bins, hess[rows], config.bins).cumsum()[:-1]
        left, right = leaf(g, h), leaf(g_all - g, h_all - h)
        score = gain(g, h, left) + gain(g_all - g, h_all - h, right)
        allowed = (h >= config.min_weight) & (h_all - h >= config.min_weight) & (signs[f] * (right - left) >= 0)
        score = np.where(allowed, score, -np.inf)
        at = int(score.argmax())
        if score[at] > best[0]:
            best = (score[at], (f, at, left[at], right[at]))
    return best[1]


def fit_trees(x: np.ndarray, y: np.ndarray, signs: Sequence[int], config: BoostConfig = BoostConfig()) -> TreeModel:
    """Fit trees for the log-odds of ``y`` (0 or 1).

    ``signs`` has one number per feature: 1 if a larger value may never lower the
    result, -1 if it may never raise it, 0 for no constraint. Below a constrained
    split the halves are held on either side of the middle of its two values, so
    the constraint holds for whole trees. Without rows of both classes the model
    has no splits.
    """
    signs = np.asarray(signs)
    share = float(np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3))
    base = float(np.log(share / (1 - share)))
    nodes = 2 ** (config.depth + 1) - 1
    feature = np.zeros((config.trees, nodes), np.int64)
    threshold = np.full((config.trees, nodes), np.inf)
    value = np.zeros((config.trees, nodes))
    model = TreeModel(feature, threshold, value, base, config.depth, config.rate)
    if len(np.unique(y)) < 2:
        return model
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, config.bins)[1:-1])) for f in range(x.shape[1])]
    codes = np.stack([np.searchsorted(e, x[:, f], side="left") for f, e in enumerate(edges)], axis=1)
    margin = np.full(len(y), base)
    for t in range(config.trees):
        p = 1 / (1 + np.exp(-margin))
        grad, hess = y - p, p * (1 - p)
        whole = np.arange(len(y))
        root = float(grad.sum() / (hess.sum() + config.ridge))
        todo = [(0, whole, (-np.inf, np.inf), root)]
        while todo:
            node, rows, bounds, leaf = todo.pop()
            value[t, node] = leaf
            if 2 * node + 2 >= nodes:
                margin[rows] += config.rate * leaf
                continue
            split = _best_split(codes, grad, hess, rows, bounds, signs, config)
            if split is None or split[1] >= len(edges[split[0]]):
                todo.append((2 * node + 1, rows, bounds, leaf))
                continue
            f, at, left, right = split
            feature[t, node], threshold[t, node] = f, edges[f][at]
            low, high = bounds
            middle = (left + right) / 2
            below = (low, middle) if signs[f] > 0 else (middle, high) if signs[f] < 0 else bounds
            above = (middle, high) if signs[f] > 0 else (low, middle) if signs[f] < 0 else bounds
            goes_left = codes[rows, f] <= at
            todo += [(2 * node + 1, rows[goes_left], below, left), (2 * node + 2, rows[~goes_left], above, right)]
    return model
