"""A generalised additive model with pairwise interactions, fitted by cyclic boosting of shallow trees.

Every feature, and a few pairs of features, own a lookup table over bins. One
boosting round visits the tables in turn and adds the leaf values of a tree with
at most four leaves. Scoring is a sum of table entries.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np

BINS, PAIR_BINS = 64, 12
RATE, ROUNDS, PAIRS, PAIR_ROUNDS = 0.15, 150, 6, 60
#: Added to the second derivative of a leaf, so that leaves of few rows stay near 0.
SHRINK = 2.0


class AdditiveModel(NamedTuple):
    base: float
    edges: list[np.ndarray]
    tables: np.ndarray
    pair_edges: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        total = np.full(len(x), self.base)
        for i, edges in enumerate(self.edges):
            total += self.tables[i, np.searchsorted(edges, x[:, i], "right")]
        coarse = [np.searchsorted(edges, x[:, i], "right") for i, edges in enumerate(self.pair_edges)]
        for (i, j), table in zip(self.pairs, self.pair_tables, strict=True):
            total += table[coarse[i], coarse[j]]
        return 1 / (1 + np.exp(-total))


def _edges(x: np.ndarray, bins: int) -> list[np.ndarray]:
    return [np.unique(np.quantile(column, np.arange(1, bins) / bins)) for column in x.T]


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + SHRINK)


def _cut(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of a row of bins into two leaves."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gains = _gain(left_g, left_h) + _gain(g.sum() - left_g, h.sum() - left_h) - _gain(g.sum(), h.sum())
    return (float(gains.max()), int(gains.argmax()) + 1) if len(gains) else (0.0, 0)


def _tree(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Leaf values, by bin, of a tree of depth two on one feature."""
    middle = _cut(g, h)[1]
    cuts = [0, _cut(g[:middle], h[:middle])[1], middle, middle + _cut(g[middle:], h[middle:])[1], len(g)]
    out = np.zeros(len(g))
    for a, b in zip(cuts, cuts[1:], strict=False):
        out[a:b] = g[a:b].sum() / (h[a:b].sum() + SHRINK)
    return out


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and leaf values of the best tree that cuts each of two features once."""
    sums = [np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (g, h)]
    quarters = []
    for s in sums:
        low, left, top, total = s[1:-1, 1:-1], s[1:-1, -1:], s[-1:, 1:-1], s[-1, -1]
        quarters.append([low, left - low, top - low, total - left - top + low])
    gains = sum(_gain(a, b) for a, b in zip(*quarters, strict=True))
    i, j = np.unravel_index(gains.argmax(), gains.shape)
    leaf = [a[i, j] / (b[i, j] + SHRINK) for a, b in zip(*quarters, strict=True)]
    rows, columns = np.arange(len(g))[:, None] > i, np.arange(g.shape[1]) > j
    return float(gains[i, j]), np.where(rows, np.where(columns, leaf[3], leaf[2]), np.where(columns, leaf[1], leaf[0]))


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Fit on rows of features and labels 0 or 1. Without rows the model scores 1/2."""
    share = (y.sum() + 1) / (len(y) + 2)
    total = np.full(len(y), np.log(share / (1 - share)))
    x = x if len(x) else np.zeros((1, x.shape[1]))
    edges, pair_edges = _edges(x, BINS), _edges(x, PAIR_BINS)
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, np.zeros((x.shape[1], BINS)), pair_edges, [], np.zeros((PAIRS, PAIR_BINS, PAIR_BINS)))
    if not len(y):
        return model._replace(pair_tables=model.pair_tables[:0])
    fine = [np.searchsorted(e, column, "right") for e, column in zip(edges, x.T, strict=True)]
    coarse = [np.searchsorted(e, column, "right") for e, column in zip(pair_edges, x.T, strict=True)]

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(ROUNDS):
        for i, bins in enumerate(fine):
            g, h = (np.bincount(bins, s, BINS) for s in slopes())
            step = RATE * _tree(g, h)
            model.tables[i] += step
            total += step[bins]

    def pair_tree(i: int, j: int) -> tuple[float, np.ndarray]:
        at = coarse[i] * PAIR_BINS + coarse[j]
        return _pair_tree(*(np.bincount(at, s, PAIR_BINS**2).reshape(PAIR_BINS, PAIR_BINS) for s in slopes()))

    model.pairs.extend(sorted(combinations(range(x.shape[1]), 2), key=lambda p: -pair_tree(*p)[0])[:PAIRS])
    for _ in range(PAIR_ROUNDS):
        for k, (i, j) in enumerate(model.pairs):
            step = RATE * pair_tree(i, j)[1]
            model.pair_tables[k] += step
            total += step[coarse[i], coarse[j]]
    return model
