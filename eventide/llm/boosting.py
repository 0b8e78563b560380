"""Gradient-boosted decision trees for yes-or-no labels, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass
class Trees:
    """Complete trees of one depth: split feature and threshold by inner node, value by leaf."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """Log odds of a yes for each row of ``x``."""
        out, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), dtype=np.int64)
            while len(node) and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            out += leaf[node - len(feature)]
        return out


def fit(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.3, smooth: float = 1.0) -> Trees:
    """Trees that lower the logistic loss of ``y`` (0 or 1) over the rows of ``x``."""
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS)[1:-1], method="lower")) for c in x.T]
    binned = np.stack([np.searchsorted(c, v) for c, v in zip(cuts, x.T)], axis=1)
    offsets = np.arange(x.shape[1]) * BINS
    share = min(max(float(y.mean()), 0.01), 0.99)
    start = float(np.log(share / (1 - share)))
    score, inner = np.full(len(x), start), 2 ** depth - 1
    features, thresholds, leaves = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, 2 ** depth))
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        g, h = y - p, p * (1 - p)
        node = np.zeros(len(x), dtype=np.int64)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            cell = ((node - first)[:, None] * (x.shape[1] * BINS) + binned + offsets).ravel()
            sums = [np.bincount(cell, np.repeat(v, x.shape[1]), width * x.shape[1] * BINS).reshape(width, x.shape[1], BINS).cumsum(axis=2) for v in (g, h)]
            gl, hl = sums
            gt, ht = gl[:, :, -1:], hl[:, :, -1:]
            gain = gl ** 2 / (hl + smooth) + (gt - gl) ** 2 / (ht - hl + smooth) - gt ** 2 / (ht + smooth)
            best = gain.reshape(width, -1).argmax(axis=1)
            for i, b in enumerate(best):
                f, k = divmod(int(b), BINS)
                if k < len(cuts[f]) and gain[i, f, k] > 1e-9:
                    features[t, first + i], thresholds[t, first + i] = f, cuts[f][k]
            node = 2 * node + 1 + (x[np.arange(len(x)), features[t, node]] > thresholds[t, node])
        leaf = node - inner
        leaves[t] = rate * np.bincount(leaf, g, 2 ** depth) / (np.bincount(leaf, h, 2 ** depth) + smooth)
        score += leaves[t, leaf]
    return Trees(features, thresholds, leaves, start)
