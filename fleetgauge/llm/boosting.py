"""Histogram-based gradient boosting for binary classification, with trees stored in flat arrays."""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 256
_L2_PENALTY = 1.0
_MIN_CHILD_WEIGHT = 1e-3
# Subsample features for each tree so that the ensemble does not depend on a single feature.
_FEATURE_FRACTION = 0.5


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(margin / 2)


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per row of each array. The children of node ``i`` are ``2i + 1`` and ``2i + 2``."""

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Return the positive class probability. Traversal is vectorised over rows and trees, one level per step."""
        n_trees, n_splits = self.features.shape
        tree = np.arange(n_trees)
        row = np.arange(len(x))[:, None]
        node = np.zeros((len(x), n_trees), np.int64)
        for _ in range(n_splits.bit_length()):
            node = (
                2 * node
                + 1
                + (x[row, self.features[tree, node]] > self.thresholds[tree, node])
            )
        return sigmoid(self.bias + self.leaves[tree, node - n_splits].sum(axis=1))


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return upper bin edges at the midpoints between distinct values, padded with infinity.

    If there are more distinct values than bins, use only the quantiles and the widest gaps.
    """
    distinct = np.unique(values)
    gaps = np.arange(len(distinct) - 1)
    if len(gaps) >= _NUM_BINS:
        widest_gaps = np.argsort(np.diff(distinct))[-_NUM_BINS // 8 :]
        quantiles = np.quantile(
            values, np.linspace(0, 1, _NUM_BINS - len(widest_gaps) - 1), method="lower"
        )
        gaps = np.union1d(
            widest_gaps, np.searchsorted(distinct, quantiles).clip(max=gaps[-1])
        )
    return np.pad(
        (distinct[gaps] + distinct[gaps + 1]) / 2,
        (0, _NUM_BINS - len(gaps)),
        constant_values=np.inf,
    )


def _find_best_splits(
    bins: np.ndarray, node: np.ndarray, n_nodes: int, grad: np.ndarray, hess: np.ndarray
):
    """Return the feature and last left-child bin of the highest-gain split for each node in a level."""

    def cumulative_histogram(weights: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(node * _NUM_BINS + column, weights, n_nodes * _NUM_BINS)
            for column in bins
        ]
        return (
            np.reshape(histograms, (len(bins), n_nodes, _NUM_BINS))
            .swapaxes(0, 1)
            .cumsum(axis=2)
        )

    left_grad = cumulative_histogram(grad)
    left_hess = cumulative_histogram(hess)
    right_grad = left_grad[..., -1:] - left_grad
    right_hess = left_hess[..., -1:] - left_hess
    scores = left_grad**2 / (left_hess + _L2_PENALTY) + right_grad**2 / (
        right_hess + _L2_PENALTY
    )
    is_valid = np.minimum(left_hess, right_hess) >= _MIN_CHILD_WEIGHT
    gains = np.where(is_valid, scores - scores[..., -1:], 0).reshape(n_nodes, -1)
    feature, split_bin = np.divmod(gains.argmax(axis=1), _NUM_BINS)
    return feature, np.where(gains.max(axis=1) > 0, split_bin, _NUM_BINS - 1)


def fit_forest(
    x: np.ndarray, labels: np.ndarray, trees: int, depth: int, learning_rate: float
) -> Forest:
    """Fit boosted trees to ``labels`` in [0, 1] with logistic loss. With no training rows, the model predicts 0.5."""
    edges = np.array([_compute_bin_edges(column) for column in x.T])
    bins = np.array(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, x.T)
        ]
    )
    bias = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    shape = (trees, 2**depth - 1)
    forest = Forest(
        bias, np.zeros(shape, np.int64), np.zeros(shape), np.zeros((trees, 2**depth))
    )
    margin = np.full(len(x), bias)
    rng = np.random.default_rng(0)
    for tree in range(trees):
        probs = sigmoid(margin)
        grad, hess = probs - labels, probs * (1 - probs)
        feature_subset = rng.permutation(len(bins))[
            : max(2, round(_FEATURE_FRACTION * len(bins)))
        ]
        node = np.zeros(len(x), np.int64)
        for n_nodes in 2 ** np.arange(depth):
            subset_idx, split_bin = _find_best_splits(
                bins[feature_subset], node, n_nodes, grad, hess
            )
            feature = feature_subset[subset_idx]
            level = slice(n_nodes - 1, 2 * n_nodes - 1)
            forest.features[tree, level], forest.thresholds[tree, level] = (
                feature,
                edges[feature, split_bin],
            )
            node = 2 * node + (bins[feature[node], np.arange(len(x))] > split_bin[node])
        newton_step = np.bincount(node, grad, 2**depth) / (
            np.bincount(node, hess, 2**depth) + _L2_PENALTY
        )
        forest.leaves[tree] = -learning_rate * newton_step
        margin += forest.leaves[tree, node]
    return forest
