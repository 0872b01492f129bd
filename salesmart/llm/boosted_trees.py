"""Gradient-boosted trees with monotonic constraints, kept as flat arrays of nodes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Trees of one depth: the children of node i are 2i + 1 and 2i + 2, and the last level is in `leaves`.

    A row goes to the second child if its feature is above the threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    start: float

    def margin(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, threshold, leaf in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(x), np.int64)
            for _ in range(len(leaf).bit_length() - 1):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return total

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(x), -30, 30)))


def fit_boosted_trees(
    x: np.ndarray, y: np.ndarray, directions: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.2, bins: int = 64, least: int = 10, ridge: float = 1.0
) -> BoostedTrees:
    """Fit the probability that y is 1 to the rows of x.

    `directions` has 1 for each feature that may only raise it, -1 for one that may only lower it, and 0 for the others.
    To keep to that, a split that goes the other way is passed over, and the middle of two children's values bounds all
    that lies below them.
    """
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[:-1])) for column in x.T]
    binned = [np.searchsorted(edge, column, "left") for edge, column in zip(edges, x.T)]
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    inner, start = 2**depth - 1, float(np.log(share / (1 - share)))
    model = BoostedTrees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, 2**depth)), start)
    margin = np.full(len(x), start)

    def value(gradient: np.ndarray, weight: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return np.clip(gradient / (weight + ridge), low, high)

    def gain(gradient: np.ndarray, weight: np.ndarray, at: np.ndarray) -> np.ndarray:
        return gradient * at - (weight + ridge) * at * at / 2

    for features, thresholds, leaves in zip(model.features, model.thresholds, model.leaves):
        p = 1 / (1 + np.exp(-margin))
        gradient, weight = y - p, p * (1 - p)
        node, low, high = np.zeros(len(x), np.int64), np.full(1, -np.inf), np.full(1, np.inf)
        for level in range(depth):
            count = 2**level
            total = [np.bincount(node, v, count)[:, None] for v in (gradient, weight, np.ones(len(x)))]
            bound = low[:, None], high[:, None]
            whole = gain(*total[:2], value(*total[:2], *bound))[:, 0]
            best, middle, way = np.full(count, 1e-6), np.zeros(count), np.zeros(count, np.int64)
            for f, edge in enumerate(edges):
                n = len(edge) + 1
                left = [np.bincount(node * n + binned[f], v, count * n).reshape(count, n).cumsum(axis=1)[:, :-1] for v in (gradient, weight, np.ones(len(x)))]
                right = [t - part for t, part in zip(total, left)]
                a, b = value(*left[:2], *bound), value(*right[:2], *bound)
                gained = gain(*left[:2], a) + gain(*right[:2], b) - whole[:, None]
                gained[(left[2] < least) | (right[2] < least) | (directions[f] * (b - a) < 0)] = 0
                at = gained.argmax(axis=1)
                rows = np.flatnonzero(gained[np.arange(count), at] > best)
                at = at[rows]
                best[rows], middle[rows], way[rows] = gained[rows, at], (a[rows, at] + b[rows, at]) / 2, directions[f]
                features[count - 1 + rows], thresholds[count - 1 + rows] = f, edge[at]
            # Children inherit the bounds; the middle bounds those of a constrained split as well.
            low, high = np.repeat(low, 2), np.repeat(high, 2)
            low[1::2][way > 0], high[0::2][way > 0] = middle[way > 0], middle[way > 0]
            low[0::2][way < 0], high[1::2][way < 0] = middle[way < 0], middle[way < 0]
            place = count - 1 + node
            node = 2 * node + (x[np.arange(len(x)), features[place]] > thresholds[place])
        sums = [np.bincount(node, v, 2**depth) for v in (gradient, weight)]
        leaves[:] = rate * value(*sums, low, high)
        margin += leaves[node]
    return model
