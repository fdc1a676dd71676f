"""Gradient-boosted oblivious trees for binary classification.

All nodes on one level of an oblivious tree share the same split, so scoring a batch takes only a few vectorized
comparisons and one lookup per tree. This lets a task score document nodes in the same place it parses them.
"""

from typing import NamedTuple

import numpy as np

from contactlake.llm.arrays import sigmoid

_HISTOGRAM_BINS = 16
_LEAF_L2_PENALTY = 2.0
_FEATURE_FRACTION = 0.5


class BoostedTrees(NamedTuple):
    """A tree ensemble with one row per tree, holding each level's split feature and threshold and each leaf's value."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the log odds of the positive class for a matrix of shape (n_features, n_samples)."""
        margin = np.zeros(feature_matrix.shape[1])
        for features, thresholds, leaf_values in zip(*self, strict=True):
            leaf_idx = np.zeros(feature_matrix.shape[1], np.uint16)
            for feature, threshold in zip(features, thresholds, strict=True):
                leaf_idx += leaf_idx + (feature_matrix[feature] > threshold)
            margin += leaf_values[leaf_idx]
        return margin


def fit_trees(
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    trees: int = 80,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit an ensemble by Newton boosting on the logistic loss, choosing splits from quantile-binned histograms."""
    bin_edges = np.quantile(
        feature_matrix,
        np.arange(_HISTOGRAM_BINS - 1) / (_HISTOGRAM_BINS - 1),
        axis=1,
        method="lower",
    ).T
    binned = np.array(
        [
            np.searchsorted(edges, row)
            for edges, row in zip(bin_edges, feature_matrix, strict=True)
        ],
        np.uint8,
    )
    rng = np.random.default_rng(0)
    margin = np.zeros(len(labels))
    fitted_trees = []
    for _ in range(trees):
        probability = sigmoid(margin)
        derivatives = (labels - probability, probability * (1 - probability))
        sampled_features = rng.permutation(len(feature_matrix))[
            : max(1, int(_FEATURE_FRACTION * len(feature_matrix)))
        ]
        leaf_idx, splits = np.zeros(len(labels), np.int64), []
        for level in range(depth):
            leaf_offsets = leaf_idx * _HISTOGRAM_BINS
            gains = np.array(
                [
                    _compute_split_gains(
                        leaf_offsets + binned[feature], 1 << level, *derivatives
                    )
                    for feature in sampled_features
                ]
            )
            best_idx, best_bin = np.unravel_index(gains.argmax(), gains.shape)
            leaf_idx = 2 * leaf_idx + (binned[sampled_features[best_idx]] > best_bin)
            splits.append(
                (
                    sampled_features[best_idx],
                    bin_edges[sampled_features[best_idx], best_bin],
                )
            )
        gradient, hessian = (
            np.bincount(leaf_idx, derivative, 1 << depth) for derivative in derivatives
        )
        leaf_values = learning_rate * gradient / (hessian + _LEAF_L2_PENALTY)
        margin += leaf_values[leaf_idx]
        fitted_trees.append((*zip(*splits, strict=True), leaf_values))
    return BoostedTrees(*map(np.array, zip(*fitted_trees, strict=True)))


def _compute_split_gains(
    histogram_idx: np.ndarray, n_leaves: int, gradient: np.ndarray, hessian: np.ndarray
) -> np.ndarray:
    """Return the split gain for each candidate threshold of one feature, summed over all leaves."""
    left_gradient, left_hessian = (
        np.bincount(histogram_idx, derivative, n_leaves * _HISTOGRAM_BINS)
        .reshape(n_leaves, -1)
        .cumsum(axis=1)
        for derivative in (gradient, hessian)
    )
    right_gradient = left_gradient[:, -1:] - left_gradient
    right_hessian = left_hessian[:, -1:] - left_hessian
    gains = left_gradient**2 / (
        left_hessian + _LEAF_L2_PENALTY
    ) + right_gradient**2 / (right_hessian + _LEAF_L2_PENALTY)
    return gains.sum(axis=0)[:-1]
