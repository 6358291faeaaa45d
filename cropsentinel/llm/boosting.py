"""Gradient-boosted trees for a yes/no label, trained and scored in NumPy.

Training works on a bounded sample that fits in memory.  Trees are complete
binary trees flattened into arrays (feature, threshold, value), so scoring
takes one vectorized step per level for all rows and trees together.  A
feature can be held monotonic: the score then never falls (+1) or never rises
(-1) as it grows.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Flattened trees; node n of a tree has children 2n + 1 (value <= threshold) and 2n + 2."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    start: float
    depth: int

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``; missing values count as 0."""
        x = np.nan_to_num(np.asarray(x, np.float64), posinf=1e300, neginf=-1e300)
        margin = np.full(len(x), self.start)
        trees = np.arange(len(self.feature))[None]
        for first in range(0, len(x), 4096):
            part = x[first:first + 4096]
            rows = np.arange(len(part))[:, None]
            node = np.zeros((len(part), len(self.feature)), np.int64)
            for _ in range(self.depth):
                above = part[rows, self.feature[trees, node]] > self.threshold[trees, node]
                node = 2 * node + 1 + above
            margin[first:first + 4096] += self.value[trees, node].sum(1)
        return 1 / (1 + np.exp(-np.clip(margin, -50, 50)))


def fit_boosted_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.15,
                      bins: int = 64, l2: float = 2.0, min_rows: int = 10,
                      monotonic: Mapping[int, int] | None = None) -> BoostedTrees:
    """Fit to features ``x`` (rows by columns) and labels ``y`` in 0 and 1.

    ``monotonic`` maps a column to +1 or -1.  A split that breaks the order is
    not made, and both sides keep to their own side of the split's middle, so
    that deeper splits cannot break it either.  With a single kind of label
    the result is a constant.
    """
    x = np.nan_to_num(np.asarray(x, np.float64), posinf=1e300, neginf=-1e300)
    y = np.asarray(y, np.float64)
    monotonic = monotonic or {}
    nodes = 2 ** (depth + 1) - 1
    feature = np.zeros((trees, nodes), np.int64)
    threshold = np.full((trees, nodes), np.inf)
    value = np.zeros((trees, nodes))
    share = (y.sum() + 1) / (len(y) + 2)
    start = float(np.log(share / (1 - share)))
    if len(y) == 0 or y.min() == y.max():
        return BoostedTrees(feature[:1], threshold[:1], value[:1], start, depth)

    columns = x.shape[1]
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1], method="lower")) for c in x.T]
    binned = np.stack([np.searchsorted(c, v, side="left") for c, v in zip(cuts, x.T)], 1)
    keys = binned + np.arange(columns) * bins
    sign = np.array([monotonic.get(c, 0) for c in range(columns)])[:, None]
    margin = np.full(len(y), start)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, curve = y - p, p * (1 - p)
        members = {0: (np.arange(len(y)), -np.inf, np.inf)}
        for node in range(nodes):
            if node not in members:
                continue
            rows, low, high = members[node]
            g, h = slope[rows].sum(), curve[rows].sum()
            value[tree, node] = np.clip(g / (h + l2), low, high)
            split = None
            if node < nodes // 2 and len(rows) >= 2 * min_rows:
                flat = keys[rows].ravel()
                sums = [
                    np.bincount(flat, np.repeat(w, columns), columns * bins).reshape(columns, bins).cumsum(1)
                    for w in (slope[rows], curve[rows], np.ones(len(rows)))
                ]
                left = np.clip(sums[0] / (sums[1] + l2), low, high)
                right = np.clip((g - sums[0]) / (h - sums[1] + l2), low, high)
                gain = (
                    left * sums[0] - 0.5 * left**2 * (sums[1] + l2)
                    + right * (g - sums[0]) - 0.5 * right**2 * (h - sums[1] + l2)
                )
                few = (sums[2] < min_rows) | (len(rows) - sums[2] < min_rows)
                gain[few | (sign * (right - left) < 0)] = -np.inf
                column, cut = np.unravel_index(gain.argmax(), gain.shape)
                if gain[column, cut] > value[tree, node] * g - 0.5 * value[tree, node] ** 2 * (h + l2) + 1e-9:
                    split = column, cut, (left[column, cut] + right[column, cut]) / 2
            if split:
                column, cut, middle = split
                feature[tree, node], threshold[tree, node] = column, cuts[column][cut]
                below = binned[rows, column] <= cut
                bounds = {0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)),
                          -1: ((middle, high), (low, middle))}[monotonic.get(int(column), 0)]
                members[2 * node + 1] = rows[below], *bounds[0]
                members[2 * node + 2] = rows[~below], *bounds[1]
            else:
                margin[rows] += rate * value[tree, node]
                # A leaf above the last level hands its value down the left side.
                while node < nodes // 2:
                    node = 2 * node + 1
                    value[tree, node] = value[tree, (node - 1) // 2]
    return BoostedTrees(feature, threshold, rate * value, start, depth)
