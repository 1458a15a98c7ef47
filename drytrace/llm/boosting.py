"""Gradient-boosted trees for a yes/no label, trained on a small table and scored as flat numpy arrays.

A forest is five arrays with one row per tree and one column per node: feature, threshold, left and right child, and
value.  Scoring moves all rows down a tree together, one level at a time.  A feature may be constrained to act in one
direction only: +1 means that a higher value never lowers the score, -1 that it never raises it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LEAF = -1


@dataclass
class Forest:
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    start: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        rows, total = np.arange(len(x)), np.full(len(x), self.start)
        for feature, threshold, left, right, value in zip(self.feature, self.threshold, self.left, self.right, self.value):
            node = np.zeros(len(x), np.int64)
            while (open_ := feature[node] != LEAF).any():
                below = x[rows, np.maximum(feature[node], 0)] <= threshold[node]
                node = np.where(open_, np.where(below, left[node], right[node]), node)
            total += value[node]
        return 1 / (1 + np.exp(-total))


def _best_split(bins, gradient, hessian, n_bins, directions, low, high, ridge):
    """The split of the greatest gain: (gain, feature, bin, left value, right value), or None."""
    best = None
    for f, direction in enumerate(directions):
        g = np.cumsum(np.bincount(bins[:, f], gradient, n_bins))
        h = np.cumsum(np.bincount(bins[:, f], hessian, n_bins))
        left = np.clip(-g / (h + ridge), low, high)
        right = np.clip(-(g[-1] - g) / (h[-1] - h + ridge), low, high)
        gain = -(g * left + (h + ridge) * left**2 / 2) - ((g[-1] - g) * right + (h[-1] - h + ridge) * right**2 / 2)
        gain[(h < 1) | (h[-1] - h < 1) | (direction * (right - left) < 0)] = -np.inf
        at = int(np.argmax(gain))
        if np.isfinite(gain[at]) and (best is None or gain[at] > best[0]):
            best = gain[at], f, at, left[at], right[at]
    return best


def train(x: np.ndarray, y: np.ndarray, directions: list[int], trees: int = 60, depth: int = 4, rate: float = 0.2,
          n_bins: int = 64, ridge: float = 1.0) -> Forest:
    """Fit a forest to rows ``x`` and labels ``y`` (0 or 1) with logistic loss.

    With one label only, or no rows, the forest returns that label's smoothed share for everything.  A monotonic
    split also bounds the values below it by the mean of its two sides, so the direction holds in the whole tree.
    """
    share = (y.sum() + 0.5) / (len(y) + 1)
    start = float(np.log(share / (1 - share)))
    size = 2 ** (depth + 1) - 1
    shape = (trees, size)
    forest = Forest(np.full(shape, LEAF), np.zeros(shape), np.zeros(shape, np.int64), np.zeros(shape, np.int64), np.zeros(shape), start)
    if len(np.unique(y)) < 2:
        return forest
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, n_bins)[1:-1])) for column in x.T]
    bins = np.stack([np.searchsorted(e, column) for e, column in zip(edges, x.T)], axis=1)
    score = np.full(len(y), start)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-score))
        gradient, hessian = p - y, p * (1 - p)
        unused = 1
        nodes = [(0, np.arange(len(y)), 0, -np.inf, np.inf)]
        while nodes:
            node, rows, level, low, high = nodes.pop()
            g, h = gradient[rows].sum(), hessian[rows].sum()
            own = float(np.clip(-g / (h + ridge), low, high))
            split = _best_split(bins[rows], gradient[rows], hessian[rows], n_bins, directions, low, high, ridge) if level < depth else None
            if split is None or split[0] <= -(g * own + (h + ridge) * own**2 / 2) + 1e-6 or split[2] >= len(edges[split[1]]):
                forest.value[tree, node] = rate * own
                score[rows] += rate * own
                continue
            _, f, at, left, right = split
            forest.feature[tree, node], forest.threshold[tree, node] = f, edges[f][at]
            forest.left[tree, node], forest.right[tree, node] = unused, unused + 1
            middle = (left + right) / 2
            bounds = {0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}
            below = bins[rows, f] <= at
            for child, own_rows, (lo, hi) in zip((unused, unused + 1), (rows[below], rows[~below]), bounds[directions[f]]):
                nodes.append((child, own_rows, level + 1, lo, hi))
            unused += 2
    return forest
