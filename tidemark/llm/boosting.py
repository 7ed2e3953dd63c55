"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Features are binned by quantile, so growing a tree level needs only the gradient sums per node,
feature and bin. Trees are complete binary trees in which node i has children 2i + 1 and 2i + 2,
so prediction is vectorized across all rows and trees with one array lookup per level.

See Friedman, "Greedy function approximation", 2001, and Ke et al., "LightGBM", 2017.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for ensemble size and regularization.

    Each tree trains on a seeded random fraction (`feature_share`) of the features, so that
    predictions do not rely on any single feature.
    """

    trees: int = 100
    depth: int = 4
    learning_rate: float = 0.1
    bins: int = 128
    min_leaf_rows: int = 5
    ridge: float = 5.0
    feature_share: float = 0.6
    seed: int = 0


@dataclass(frozen=True)
class Forest:
    """A tree ensemble. At each internal node, rows whose feature exceeds the threshold go right."""

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of the feature matrix `x`."""
        num_trees, num_splits = self.features.shape
        trees = np.arange(num_trees)
        nodes = np.zeros((len(x), num_trees), np.int64)
        for _ in range(num_splits.bit_length()):
            values = np.take_along_axis(x, self.features[trees, nodes], 1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(self.bias + self.leaves[trees, nodes - num_splits].sum(1))


def fit_forest(
    x: np.ndarray, labels: np.ndarray, settings: BoostingSettings = BoostingSettings()
) -> Forest:
    """Fit an ensemble by Newton boosting on logistic loss. With no rows, it always predicts 0.5."""
    num_splits = 2**settings.depth - 1
    forest = Forest(
        bias=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((settings.trees, num_splits), np.int64),
        thresholds=np.full((settings.trees, num_splits), np.inf),
        leaves=np.zeros((settings.trees, num_splits + 1)),
    )
    if not len(x):
        return forest
    edges = np.array([_bin_edges(column, settings.bins) for column in x.T])
    binned = np.array(
        [np.searchsorted(col_edges, column) for col_edges, column in zip(edges, x.T)]
    )
    margins = np.full(len(x), forest.bias)
    row_indices = np.arange(len(x))
    rng = np.random.default_rng(settings.seed)
    features_per_tree = math.ceil(settings.feature_share * len(edges))
    for tree in range(settings.trees):
        feature_subset = rng.permutation(len(edges))[:features_per_tree]
        probs = _sigmoid(margins)
        gradients, hessians = probs - labels, probs * (1 - probs)
        nodes = np.zeros(len(x), np.int64)
        for width in (2**level for level in range(settings.depth)):
            best_indices, bins = _find_best_splits(
                binned[feature_subset], nodes, width, gradients, hessians, settings
            )
            features = feature_subset[best_indices]
            forest.features[tree, width - 1 : 2 * width - 1] = features
            forest.thresholds[tree, width - 1 : 2 * width - 1] = edges[features, bins]
            nodes = 2 * nodes + (binned[features[nodes], row_indices] > bins[nodes])
        grad_sum, hess_sum = (
            np.bincount(nodes, w, num_splits + 1) for w in (gradients, hessians)
        )
        forest.leaves[tree] = (
            -settings.learning_rate * grad_sum / (hess_sum + settings.ridge)
        )
        margins += forest.leaves[tree, nodes]
    return forest


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return upper bin edges midway between values, with infinity for the last and unused bins."""
    distinct = np.unique(values)
    quantiles = np.quantile(values, np.arange(1, num_bins) / num_bins, method="lower")
    lower_indices = np.flatnonzero(
        np.isin(distinct[:-1], quantiles) | (len(distinct) <= num_bins)
    )
    edges = (distinct[lower_indices] + distinct[lower_indices + 1]) / 2
    return np.append(edges, np.full(num_bins - len(edges), np.inf))


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    width: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    settings: BoostingSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level.

    If no split has positive gain, all bins go left.
    """
    num_bins = settings.bins
    weights = (gradients, hessians, None)
    flat_indices = (nodes * num_bins + column for column in binned)
    histograms = np.array(
        [
            [np.bincount(idx, w, width * num_bins) for w in weights]
            for idx in flat_indices
        ]
    )
    left = histograms.reshape(-1, 3, width, num_bins).transpose(1, 2, 0, 3).cumsum(-1)
    parent = left[..., -1:]
    right = parent - left

    def score(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + settings.ridge)

    is_valid = np.minimum(left[2], right[2]) >= settings.min_leaf_rows
    gains = np.where(is_valid, score(left) + score(right) - score(parent), 0).reshape(
        width, -1
    )
    features, split_bins = np.divmod(gains.argmax(1), num_bins)
    return features, np.where(gains.max(1) > 0, split_bins, num_bins - 1)
