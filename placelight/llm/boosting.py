"""Gradient-boosted trees and isotonic calibration for a dense feature matrix of bounded size."""

from typing import NamedTuple

import numpy as np

_BINS = 64
_LEAF_PENALTY = 1.0


class BoostedTrees(NamedTuple):
    """Oblivious trees: all nodes at a level share one split, so scoring needs no branching."""

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        n_trees: int,
        depth: int,
        learning_rate: float,
    ) -> "BoostedTrees":
        """Fit by Newton boosting on the logistic loss, splitting between feature quantiles."""
        bin_edges = np.array([_bin_edges(column) for column in samples.T])
        bins = [
            np.searchsorted(*pair) for pair in zip(bin_edges, samples.T, strict=True)
        ]
        prior = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
        margins = np.full(len(labels), prior)
        splits = np.zeros((n_trees, depth, 2), dtype=np.int64)
        leaves = np.zeros((n_trees, 1 << depth))
        for tree in range(n_trees):
            probs = _logistic(margins)
            grad_stats = (labels - probs, probs * (1 - probs))
            nodes = np.zeros(len(labels), dtype=np.int64)
            for level in range(depth):
                gains = np.array(
                    [
                        _split_gains(nodes, feature_bins, grad_stats, 1 << level)
                        for feature_bins in bins
                    ]
                )
                feature, split_bin = splits[tree, level] = divmod(
                    gains.argmax(), _BINS - 1
                )
                nodes = 2 * nodes + (bins[feature] > split_bin)
            residual, hessian = (
                np.bincount(nodes, stat, 1 << depth) for stat in grad_stats
            )
            leaves[tree] = learning_rate * residual / (hessian + _LEAF_PENALTY)
            margins += leaves[tree, nodes]
        return cls(
            prior, splits[..., 0], bin_edges[splits[..., 0], splits[..., 1]], leaves
        )

    def chances(self, samples: np.ndarray) -> np.ndarray:
        """Return the uncalibrated positive-class probability for each sample."""
        place_values = 1 << np.arange(self.features.shape[1])[::-1]
        nodes = (samples[:, self.features] > self.thresholds) @ place_values
        return _logistic(
            self.prior + self.leaves[np.arange(len(self.leaves)), nodes].sum(axis=1)
        )


class Isotonic(NamedTuple):
    """Isotonic (non-decreasing) regression of labels on scores, stored as interpolation points."""

    scores: np.ndarray
    rates: np.ndarray

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> "Isotonic":
        """Fit with the pool adjacent violators algorithm. Empty input maps every score to 0."""
        unique_scores, inverse, counts = np.unique(
            scores, return_inverse=True, return_counts=True
        )
        pools = []
        for high, positives, count in zip(
            unique_scores, np.bincount(inverse, labels), counts, strict=True
        ):
            low = high
            while pools and pools[-1][2] * count >= positives * pools[-1][3]:
                low, _, prev_positives, prev_count = pools.pop()
                positives = positives + prev_positives
                count = count + prev_count
            pools.append((low, high, positives, count))
        pools = np.array(pools or [(0.0, 1.0, 0.0, 1.0)])
        return cls(pools[:, :2].ravel(), np.repeat(pools[:, 2] / pools[:, 3], 2))

    def calibrate(self, scores: np.ndarray) -> np.ndarray:
        """Return the calibrated positive-class probability for each score."""
        return np.interp(scores, self.scores, self.rates)


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return bin edges at midpoints between distinct values, always including the first midpoint."""
    unique_values = np.unique(column)
    if len(unique_values) < 2:
        return np.full(_BINS - 1, np.inf)
    indices = np.linspace(0, len(unique_values) - 2, _BINS - 1).round().astype(int)
    return (unique_values[indices] + unique_values[indices + 1]) / 2


def _split_gains(
    nodes: np.ndarray,
    bins: np.ndarray,
    grad_stats: tuple[np.ndarray, np.ndarray],
    n_nodes: int,
) -> np.ndarray:
    """Return the split gain at each bin edge of one feature, summed over all nodes."""
    hist_indices = nodes * _BINS + bins
    residual, hessian = (
        np.bincount(hist_indices, stat, n_nodes * _BINS)
        .reshape(n_nodes, _BINS)
        .cumsum(axis=1)
        for stat in grad_stats
    )
    left_gain = residual**2 / (hessian + _LEAF_PENALTY)
    right_gain = (residual[:, -1:] - residual) ** 2 / (
        hessian[:, -1:] - hessian + _LEAF_PENALTY
    )
    return (left_gain + right_gain).sum(axis=0)[:-1]


def _logistic(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
