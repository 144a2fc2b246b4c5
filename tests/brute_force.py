"""Single-machine reference implementations of the numerical operators."""

from __future__ import annotations

import numpy as np
import pandas as pd


def to_dense_matrix(entries: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert ``(row, column, value)`` entries to row ids, column ids and a dense matrix."""
    row_ids, row_indices = np.unique(entries.iloc[:, 0], return_inverse=True)
    column_ids, column_indices = np.unique(entries.iloc[:, 1], return_inverse=True)
    matrix = np.zeros((len(row_ids), len(column_ids)))
    np.add.at(matrix, (row_indices, column_indices), entries.iloc[:, 2].to_numpy())
    return row_ids, column_ids, matrix


def normalize_signs(vectors: np.ndarray) -> np.ndarray:
    return vectors * np.sign(
        vectors[np.abs(vectors).argmax(axis=0), np.arange(vectors.shape[1])]
    )


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    values, vectors = np.linalg.eigh(matrix)
    order = np.argsort(-np.abs(values))[:k]
    return values[order], normalize_signs(vectors[:, order])


def farthest_first(points: np.ndarray, k: int) -> list[int]:
    center_indices, distances = [0], []
    while len(center_indices) < min(k, len(points)):
        distances.append(np.linalg.norm(points - points[center_indices[-1]], axis=1))
        center_indices.append(int(np.min(distances, axis=0).argmax()))
    return center_indices


def distance_correlation(points: np.ndarray, *projections: np.ndarray) -> np.ndarray:
    """Compute Pearson's r between the original distances and those of each projection, over all ordered pairs."""
    sums, products = 0, 0
    for i in range(len(points)):
        distances = np.array(
            [
                np.linalg.norm(coords - coords[i], axis=1)
                for coords in (points, *projections)
            ]
        )
        sums = sums + distances.sum(axis=1)
        products = products + distances @ distances.T
    scatter = products - np.outer(sums, sums) / len(points) ** 2
    return scatter[0, 1:] / np.sqrt(scatter[0, 0] * np.diag(scatter)[1:])


def mean_auc(
    scores: np.ndarray, pos_mask: np.ndarray, neg_mask: np.ndarray | None = None
) -> float:
    """Compute mean per-user AUC: how often a positive item outscores a negative one, counting ties as half."""
    aucs = []
    for row, is_pos, is_neg in zip(
        np.broadcast_to(scores, pos_mask.shape),
        pos_mask,
        ~pos_mask if neg_mask is None else neg_mask,
    ):
        if is_pos.any() and is_neg.any():
            neg_scores = np.sort(row[is_neg])
            doubled_ranks = neg_scores.searchsorted(
                row[is_pos], "left"
            ) + neg_scores.searchsorted(row[is_pos], "right")
            aucs.append(doubled_ranks.mean() / 2 / len(neg_scores))
    return float(np.mean(aucs))


def sequential_bpr(
    pos_mask: np.ndarray, user_factors: np.ndarray, item_factors: np.ndarray, settings
) -> list[float]:
    """Train BPR with sequential SGD on independently sampled triplets and return the mean loss per epoch."""
    rng = np.random.default_rng(0)
    learning_rate = settings.rate
    reg = settings.regularization
    biases, losses = np.zeros(pos_mask.shape[1]), []
    candidates = [
        (np.flatnonzero(is_pos), np.flatnonzero(~is_pos)) for is_pos in pos_mask
    ]
    for draws in rng.random((settings.epochs * settings.epoch_size(len(pos_mask)), 3)):
        user = int(draws[0] * len(pos_mask))
        i, j = (
            item_indices[int(draw * len(item_indices))]
            for item_indices, draw in zip(candidates[user], draws[1:])
        )
        p = user_factors[user].copy()
        qi = item_factors[i].copy()
        qj = item_factors[j].copy()
        weight = 1 / (1 + np.exp(biases[i] - biases[j] + p @ (qi - qj)))
        user_factors[user] += learning_rate * (weight * (qi - qj) - reg * p)
        for item, q, signed_weight in ((i, qi, weight), (j, qj, -weight)):
            item_factors[item] += learning_rate * (signed_weight * p - reg * q)
            biases[item] += learning_rate * (signed_weight - reg * biases[item])
        losses.append(
            reg * (p @ p + qi @ qi + qj @ qj + biases[i] ** 2 + biases[j] ** 2)
            - np.log(1 - weight)
        )
    return np.reshape(losses, (settings.epochs, -1)).mean(axis=1).tolist()
