"""Histogram gradient-boosted trees for the logistic loss, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tastegrid.llm.examples import sigmoid


@dataclass(frozen=True)
class BoostingSettings:
    trees: int = 60
    depth: int = 4
    rate: float = 0.2
    bins: int = 128
    regularization: float = 1.0
    fewest_in_leaf: int = 2
    feature_share: float = 0.5
    seed: int = 42


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, with one row per tree in each array.

    Node ``i`` has children ``2i + 1`` and ``2i + 2``; values above its threshold go to the latter. Nodes without a
    split have an infinite threshold, so traversal is vectorized over all rows and trees, one level at a time.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def logits(self, values: np.ndarray) -> np.ndarray:
        n_trees, n_internal = self.features.shape
        rows = np.arange(len(values))[:, None]
        trees = np.arange(n_trees)
        node = np.zeros((len(values), n_trees), np.int64)
        for _ in range(n_internal.bit_length()):
            node = (
                2 * node
                + 1
                + (
                    values[rows, self.features[trees, node]]
                    > self.thresholds[trees, node]
                )
            )
        return self.base + self.leaves[trees, node - n_internal].sum(axis=1)


def fit_forest(
    values: np.ndarray,
    labels: np.ndarray,
    base_logit: float,
    settings: BoostingSettings,
) -> Forest:
    """Fit boosted trees starting from ``base_logit``. Each tree uses a random subset of quantile-binned features."""
    shape = (settings.trees, 2**settings.depth - 1)
    forest = Forest(
        base_logit,
        np.zeros(shape, np.int64),
        np.full(shape, np.inf),
        np.zeros((shape[0], shape[1] + 1)),
    )
    if not len(labels):
        return forest
    bin_edges = np.stack(
        [_compute_bin_edges(column, settings.bins) for column in values.T]
    )
    binned = np.stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, values.T)]
    )
    rng = np.random.default_rng(settings.seed)
    rows = np.arange(len(labels))
    logits = np.full(len(labels), base_logit)

    for tree in range(settings.trees):
        probs = sigmoid(logits)
        residuals, hessians = labels - probs, probs * (1 - probs)
        sampled_features = rng.permutation(len(bin_edges))[
            : max(1, round(settings.feature_share * len(bin_edges)))
        ]
        node = np.zeros(len(labels), np.int64)
        for n_nodes in (2**level for level in range(settings.depth)):
            best_idx, split_bin = _find_best_splits(
                binned[sampled_features], node, n_nodes, residuals, hessians, settings
            )
            feature = sampled_features[best_idx]
            forest.features[tree, n_nodes - 1 : 2 * n_nodes - 1] = feature
            forest.thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = bin_edges[
                feature, split_bin
            ]
            node = 2 * node + (binned[feature[node], rows] > split_bin[node])
        residual_sums, hessian_sums = (
            np.bincount(node, weights, shape[1] + 1)
            for weights in (residuals, hessians)
        )
        forest.leaves[tree] = (
            settings.rate * residual_sums / (hessian_sums + settings.regularization)
        )
        logits += forest.leaves[tree, node]
    return forest


def _compute_bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper bin edges, midway between adjacent values. The last bin and any unused bins end at infinity."""
    distinct = np.unique(column).astype(np.float64)
    idx = np.unique(
        np.searchsorted(
            distinct, np.quantile(column, np.arange(1, n_bins) / n_bins, method="lower")
        )
    )
    idx = idx[idx < len(distinct) - 1]
    return np.pad(
        (distinct[idx] + distinct[idx + 1]) / 2,
        (0, n_bins - len(idx)),
        constant_values=np.inf,
    )


def _find_best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    settings: BoostingSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the split feature and last left-child bin for each node of a level. The final bin means no split."""
    histogram_indices = binned + node * settings.bins

    def build_cumulative_histograms(weights: np.ndarray | None) -> np.ndarray:
        histograms = [
            np.bincount(idx, weights, n_nodes * settings.bins).reshape(n_nodes, -1)
            for idx in histogram_indices
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    def score_leaf(totals: np.ndarray) -> np.ndarray:
        return totals[0] ** 2 / (totals[1] + settings.regularization)

    left_totals = np.stack(
        [
            build_cumulative_histograms(weights)
            for weights in (residuals, hessians, None)
        ]
    )
    parent_totals = left_totals[..., -1:]
    gain = (
        score_leaf(left_totals)
        + score_leaf(parent_totals - left_totals)
        - score_leaf(parent_totals)
    )
    gain[
        np.minimum(left_totals[2], parent_totals[2] - left_totals[2])
        < settings.fewest_in_leaf
    ] = 0
    gain = gain.reshape(n_nodes, -1)
    feature, split_bin = np.divmod(gain.argmax(axis=1), settings.bins)
    return feature, np.where(gain.max(axis=1) > 1e-9, split_bin, settings.bins - 1)
