"""Decision trees on binned columns, flattened into arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class Binned:
    """Rows, the cuts between each column's bins, and the rows' bins, numbered
    on from column to column."""

    rows: np.ndarray
    cuts: list[np.ndarray]
    bins: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray) -> Binned:
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in rows.T]
        bins = np.column_stack([np.searchsorted(c, column) for c, column in zip(cuts, rows.T)])
        return cls(rows, cuts, bins + np.arange(rows.shape[1]) * BINS)


@dataclass
class Trees:
    """Complete trees of one depth: feature and threshold of each inner node in
    level order, value of each leaf, and what all sums start from."""

    start: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    @classmethod
    def empty(cls, trees: int, depth: int, start: float) -> Trees:
        inner = 2 ** depth - 1
        return cls(start, np.zeros((trees, inner), dtype=np.int64), np.full((trees, inner), np.inf),
                   np.zeros((trees, inner + 1)))

    def sums(self, rows: np.ndarray) -> np.ndarray:
        """Start plus the values of the leaves that each row reaches, all rows
        going down a level at a time."""
        total = np.full(len(rows), self.start)
        each, inner = np.arange(len(rows)), self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(rows), dtype=np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[each, feature[node]] > threshold[node])
            total += value[node - inner]
        return total

    def grow(self, tree: int, binned: Binned, slope: np.ndarray, bend: np.ndarray, ridge: float,
             columns: np.ndarray | None = None) -> np.ndarray:
        """Grow one tree by histograms of slope and bend (sums of a loss's first
        and second derivatives, or of labels and weights); returns each row's
        value. ``columns`` limits the columns that may split."""
        width, inner = binned.rows.shape[1], self.feature.shape[1]
        each, node, first = np.arange(len(slope)), np.zeros(len(slope), dtype=np.int64), 0
        allowed = np.isin(np.arange(width), np.arange(width) if columns is None else columns)[None, :, None]
        while first < inner:
            n = first + 1
            place = ((node - first)[:, None] * (width * BINS) + binned.bins).reshape(-1)
            g, h = (np.bincount(place, np.repeat(x, width), n * width * BINS).reshape(n, width, BINS).cumsum(axis=2)
                    for x in (slope, bend))
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g ** 2 / (h + ridge) + (all_g - g) ** 2 / (all_h - h + ridge) - all_g ** 2 / (all_h + ridge)
            gain = np.where(allowed, gain, 0).reshape(n, -1)
            best = gain.argmax(axis=1)
            for k in np.flatnonzero(gain[np.arange(n), best] > 1e-3):
                column, cut = divmod(int(best[k]), BINS)
                if cut < len(binned.cuts[column]):
                    self.feature[tree, first + k] = column
                    self.threshold[tree, first + k] = binned.cuts[column][cut]
            node = 2 * node + 1 + (binned.rows[each, self.feature[tree][node]] > self.threshold[tree][node])
            first = 2 * first + 1
        leaf = node - inner
        self.value[tree] = np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + ridge)
        return self.value[tree][leaf]
