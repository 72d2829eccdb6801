"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. ``ridge`` is an L2 penalty that shrinks leaves with few samples."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.1
    ridge: float = 2.0
    min_gain: float = 2.0


@dataclass(frozen=True)
class GradientBoostedTrees:
    """Ensemble of complete binary trees, one per array row. Node n has children 2n + 1 and 2n + 2.

    A sample goes right if its value for the node's split feature (``features``) exceeds the node's
    threshold (``thresholds``). Unsplit nodes have an infinite threshold. Leaf values are added to
    ``bias`` in log-odds space.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Predict probabilities with a level-wise traversal vectorized over samples and trees."""
        tree_idx = np.arange(len(self.leaves))
        n_internal_nodes = self.features.shape[1]
        node_idx = np.zeros((len(samples), len(tree_idx)), np.intp)
        for _ in range(n_internal_nodes.bit_length()):
            feature_values = np.take_along_axis(
                samples, self.features[tree_idx, node_idx], axis=1
            )
            node_idx = (
                2 * node_idx
                + 1
                + (feature_values > self.thresholds[tree_idx, node_idx])
            )
        return _logistic(
            self.bias + self.leaves[tree_idx, node_idx - n_internal_nodes].sum(axis=1)
        )


def fit_boosted_trees(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> GradientBoostedTrees:
    """Fit a model minimizing log loss on labels in [0, 1]. With no samples, it predicts 0.5."""
    n_internal_nodes = (1 << params.depth) - 1
    model = GradientBoostedTrees(
        bias=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((params.trees, n_internal_nodes), np.intp),
        thresholds=np.full((params.trees, n_internal_nodes), np.inf),
        leaves=np.zeros((params.trees, n_internal_nodes + 1)),
    )
    if not len(labels):
        return model
    quantiles = np.quantile(samples, np.arange(1, params.bins) / params.bins, axis=0).T
    bin_edges = np.pad(quantiles, ((0, 0), (0, 1)), constant_values=np.inf)
    binned = np.column_stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)]
    )
    row_idx = np.arange(len(labels))
    log_odds = np.full(len(labels), model.bias)
    for tree_idx in range(params.trees):
        probs = _logistic(log_odds)
        gradient, hessian = labels - probs, probs * (1 - probs)
        node_idx = np.zeros(len(labels), np.intp)
        for n_nodes in (1 << level for level in range(params.depth)):
            feature, split_bin = _find_best_splits(
                binned, node_idx, n_nodes, gradient, hessian, params
            )
            model.features[tree_idx, n_nodes - 1 : 2 * n_nodes - 1] = feature
            model.thresholds[tree_idx, n_nodes - 1 : 2 * n_nodes - 1] = bin_edges[
                feature, split_bin
            ]
            node_idx = 2 * node_idx + (
                binned[row_idx, feature[node_idx]] > split_bin[node_idx]
            )
        grad_sum, hess_sum = (
            np.bincount(node_idx, stat, n_internal_nodes + 1)
            for stat in (gradient, hessian)
        )
        model.leaves[tree_idx] = (
            params.learning_rate * grad_sum / (hess_sum + params.ridge)
        )
        log_odds += model.leaves[tree_idx, node_idx]
    return model


def _find_best_splits(
    binned: np.ndarray,
    node_idx: np.ndarray,
    n_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    shape = (n_nodes, binned.shape[1], params.bins)
    hist_idx = (
        (node_idx[:, None] * shape[1] + np.arange(shape[1])) * shape[2] + binned
    ).ravel()
    cum_grad, cum_hess = (
        np.bincount(hist_idx, np.repeat(stat, shape[1]), np.prod(shape))
        .reshape(shape)
        .cumsum(axis=2)
        for stat in (gradient, hessian)
    )
    left_score = cum_grad**2 / (cum_hess + params.ridge)
    right_score = (cum_grad[..., -1:] - cum_grad) ** 2 / (
        cum_hess[..., -1:] - cum_hess + params.ridge
    )
    gain = (left_score + right_score - left_score[..., -1:]).reshape(n_nodes, -1)
    feature, split_bin = np.divmod(gain.argmax(axis=1), params.bins)
    return feature, np.where(
        gain.max(axis=1) > params.min_gain, split_bin, params.bins - 1
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
