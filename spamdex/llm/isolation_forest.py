"""Isolation forest in numpy: rows that random splits cut off early are anomalies."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def usual_path(n: np.ndarray | float) -> np.ndarray:
    """Mean depth of an unsuccessful search in a random binary tree of ``n`` rows."""
    n = np.asarray(n, float)
    more = np.maximum(n, 2.0)
    return np.where(n > 2, 2 * (np.log(more - 1) + np.euler_gamma) - 2 * (more - 1) / more, np.where(n > 1, 1.0, 0.0))


@dataclass(frozen=True)
class Forest:
    """Trees as arrays of (tree, node): a leaf has feature -1 and its path length as value."""

    feature: np.ndarray
    value: np.ndarray
    child: np.ndarray
    tree_rows: int

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly score in (0, 1) of each row; higher means easier to isolate."""
        total, at_row = np.zeros(len(rows)), np.arange(len(rows))
        for feature, value, child in zip(self.feature, self.value, self.child, strict=True):
            node = np.zeros(len(rows), np.int32)
            rest = at_row
            while len(rest):
                at = node[rest]
                rest, at = rest[inner := feature[at] >= 0], at[inner]
                node[rest] = child[at] + (rows[rest, feature[at]] >= value[at])
            total += value[node]
        return 2.0 ** (-total / len(self.feature) / max(float(usual_path(self.tree_rows)), 1e-9))


def fit_forest(rows: np.ndarray, low: np.ndarray, high: np.ndarray, trees: int = 100, tree_rows: int = 256, seed: int = 7) -> Forest:
    """Grow random trees, each over at most ``tree_rows`` of the usual ``rows``.

    Splits fall anywhere between ``low`` and ``high``, the range of all rows that
    may be scored. Whatever lies where no usual row is gets cut off after a few.
    """
    rng, size = np.random.default_rng(seed), min(tree_rows, len(rows))
    depth = int(np.ceil(np.log2(max(size, 2)))) + 1
    width, spread = 2 ** (depth + 1), np.flatnonzero(high > low)
    feature, value, child = np.full((trees, width), -1, np.int32), np.zeros((trees, width)), np.zeros((trees, width), np.int32)
    most = 1
    for t in range(trees):
        todo, used = [(0, 0, rows[rng.choice(len(rows), size, replace=False)], low, high)], 1
        while todo:
            node, level, part, bottom, top = todo.pop()
            if len(part) <= 1 or level == depth or len(spread) == 0:
                value[t, node] = level + usual_path(len(part))
                continue
            f = rng.choice(spread)
            cut = rng.uniform(bottom[f], top[f])
            feature[t, node], value[t, node], child[t, node] = f, cut, used
            left_top, right_bottom = top.copy(), bottom.copy()
            left_top[f] = right_bottom[f] = cut
            todo.append((used, level + 1, part[part[:, f] < cut], bottom, left_top))
            todo.append((used + 1, level + 1, part[part[:, f] >= cut], right_bottom, top))
            used += 2
        most = max(most, used)
    return Forest(feature[:, :most].copy(), value[:, :most].copy(), child[:, :most].copy(), size)
