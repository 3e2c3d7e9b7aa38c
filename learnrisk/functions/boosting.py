"""Histogram gradient boosting for binary labels, in NumPy.

Trees are complete: node k has the children 2k + 1 and 2k + 2, and a node that
is not split sends every row left. Rows go left where ``x <= threshold``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

L2, MIN_HESSIAN = 1.0, 1.0


@dataclass
class BoostedTrees:
    """Arrays with a row per tree: split features and thresholds, leaf values and rows seen by node."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        out, rows, inner = np.zeros(len(x)), np.arange(len(x)), self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            while len(x) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            out += value[node - inner]
        return out

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.log_odds(x)))

    def node_tables(self) -> list[dict[int, tuple]]:
        """Per tree: node to (value, rows, left, right, feature, threshold); leaves have -1 for children."""
        tables, inner = [], self.feature.shape[1]
        for feature, threshold, value, cover in zip(self.feature, self.threshold, self.value, self.cover):
            nodes: dict[int, tuple] = {}
            open_nodes = [0]
            while open_nodes:
                k = open_nodes.pop()
                if k < inner and np.isfinite(threshold[k]):
                    nodes[k] = (0.0, float(cover[k]), 2 * k + 1, 2 * k + 2, int(feature[k]), float(threshold[k]))
                    open_nodes += [2 * k + 1, 2 * k + 2]
                else:
                    leaf = k
                    while leaf < inner:
                        leaf = 2 * leaf + 1
                    nodes[k] = (float(value[leaf - inner]), float(cover[k]), -1, -1, 0, 0.0)
            tables.append(nodes)
        return tables


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int, depth: int, rate: float, row_share: float = 1.0,
              feature_share: float = 1.0, bins: int = 32, seed: int = 42) -> BoostedTrees:
    """Second-order boosting on log loss. The first tree's leaves also hold the base rate's log odds."""
    n, width = x.shape
    rng = np.random.default_rng(seed)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) if n else np.zeros(1) for column in x.T]
    binned = [np.searchsorted(e, column).astype(np.min_scalar_type(bins)) for e, column in zip(edges, x.T)]
    share = np.clip(y.mean(), 1e-6, 1 - 1e-6) if n else 0.5
    base = float(np.log(share / (1 - share)))
    odds, inner = np.full(n, base), 2 ** depth - 1
    out = BoostedTrees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf),
                       np.zeros((trees, inner + 1)), np.zeros((trees, 2 * inner + 1)))
    for t in range(trees):
        p = 1 / (1 + np.exp(-odds))
        used = rng.random(n) < row_share
        gradient, hessian = np.where(used, p - y, 0.0), np.where(used, p * (1 - p), 0.0)
        barred = np.ones(width, bool)
        barred[rng.permutation(width)[:max(1, round(feature_share * width))]] = False
        seen = np.flatnonzero(used) if row_share < 1 else slice(None)  # the others add nothing to any sum
        weights = gradient[seen], hessian[seen]
        columns = {k: binned[k][seen] for k in np.flatnonzero(~barred)}
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, wide = 2 ** level - 1, 2 ** level
            g, h = np.zeros((2, wide, width, bins))
            start = (node[seen] - first) * bins
            for k, column in columns.items():  # one feature at a time, to hold little besides the rows
                at = start + column
                for sums, w in zip((g, h), weights):
                    sums[:, k] = np.bincount(at, w, wide * bins).reshape(wide, bins).cumsum(axis=1)
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g ** 2 / (h + L2) + (all_g - g) ** 2 / (all_h - h + L2) - all_g ** 2 / (all_h + L2)
            gain[(h < MIN_HESSIAN) | (all_h - h < MIN_HESSIAN)] = 0
            gain[:, barred] = 0
            best = gain.reshape(wide, -1).argmax(axis=1)
            for k in np.flatnonzero(gain.reshape(wide, -1).max(axis=1) > 1e-9):
                column, cut = divmod(int(best[k]), bins)
                out.feature[t, first + k], out.threshold[t, first + k] = column, edges[column][cut]
            out.cover[t, first:first + wide] = np.bincount(node - first, minlength=wide)
            node = 2 * node + 1 + (x[np.arange(n), out.feature[t, node]] > out.threshold[t, node])
        leaf = node - inner
        out.cover[t, inner:] = np.bincount(leaf, minlength=inner + 1)
        g, h = (np.bincount(leaf, w, inner + 1) for w in (gradient, hessian))
        out.value[t] = -rate * g / (h + L2)
        odds += out.value[t][leaf]
    if trees:
        out.value[0] += base
    return out
