"""Executor-side bounding balls and the trees that partition points into them.

Points are represented as *offsets* from a central pivot. Each ball stores its center, its radius and the maximum
norm of its offsets (``reaches``).
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tastegrid.functions.arrays import distances, lengths, row_slices

# Widen bounds by this factor so that rounding error never prunes a valid pair.
BOUND_SAFETY_FACTOR = 1 + 1e-12

# Maximum number of points per ball when partitioning points within a task.
POINTS_PER_BALL = 128


@dataclass(frozen=True)
class SplitTree:
    """A complete binary tree in heap order. Internal nodes split points at the median, and leaves store centers.

    An internal node projects offsets onto its row of ``vectors``, or takes their norms if that row is zero, and
    compares the result with its entry in ``thresholds``. Ties are broken by id, so duplicates also split evenly.
    """

    vectors: np.ndarray
    thresholds: np.ndarray
    ties: np.ndarray

    @classmethod
    def fit(cls, offsets: np.ndarray, ids: np.ndarray, depth: int) -> SplitTree:
        """Build a tree of ``depth`` levels, or fewer if needed to avoid empty leaves."""
        n_leaves = 1 << min(depth, len(ids).bit_length() - 1)
        tree = cls(
            np.zeros((2 * n_leaves, offsets.shape[1])),
            np.zeros(2 * n_leaves),
            np.zeros(2 * n_leaves, np.int64),
        )
        rows_by_node = {1: np.arange(len(ids))}
        for node in range(1, n_leaves):
            rows = rows_by_node.pop(node)
            tree.vectors[node] = _choose_split_direction(offsets[rows])
            keys = _compute_split_keys(offsets[rows], tree.vectors[node])
            order = np.lexsort((ids[rows], keys))
            mid = len(rows) // 2
            tree.thresholds[node], tree.ties[node] = (
                keys[order[mid]],
                ids[rows[order[mid]]],
            )
            rows_by_node[2 * node], rows_by_node[2 * node + 1] = np.split(
                rows[order], [mid]
            )
        for node, rows in rows_by_node.items():
            tree.vectors[node] = offsets[rows].mean(axis=0)
        return tree

    def leaves(self, offsets: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return the leaf node index of each point."""
        nodes = np.ones(len(ids), np.int64)
        for _ in range(len(self.ties).bit_length() - 2):
            keys = _compute_split_keys(offsets, self.vectors[nodes])
            thresholds = self.thresholds[nodes]
            nodes = 2 * nodes + (
                (keys > thresholds) | (keys == thresholds) & (ids >= self.ties[nodes])
            )
        return nodes


class BoundingBalls(NamedTuple):
    centers: np.ndarray
    radii: np.ndarray
    reaches: np.ndarray

    @classmethod
    def around(
        cls, offsets: np.ndarray, labels: np.ndarray, centers: np.ndarray
    ) -> tuple[BoundingBalls, np.ndarray]:
        """Return the bounding balls around ``centers`` and the index of each ball's largest-norm point.

        ``labels`` assigns each point to a ball. Every ball must have at least one point.
        """
        radii = np.zeros(len(centers))
        norms = lengths(offsets)
        np.maximum.at(radii, labels, lengths(offsets - centers[labels]))
        outermost = np.lexsort((norms, labels))[np.cumsum(np.bincount(labels)) - 1]
        return cls(centers, radii, norms[outermost]), outermost

    def farthest_from(self, other: BoundingBalls) -> np.ndarray:
        """Return an upper bound on the point-to-point distance for each pair of balls.

        By the parallelogram law, ``|x - y|^2 = 2|x|^2 + 2|y|^2 - |x + y|^2``. On a sphere, where the triangle
        inequality prunes little, this limits a ball's candidates to the few that intersect its reflection through
        the pivot.
        """
        radius_sums = np.add.outer(self.radii, other.radii)
        max_norms = self.reaches[:, None]
        reflected_gaps = np.maximum(
            distances(self.centers, -other.centers) - BOUND_SAFETY_FACTOR * radius_sums,
            0,
        )
        parallelogram_bound = np.sqrt(
            np.maximum(
                BOUND_SAFETY_FACTOR * 2 * (max_norms**2 + other.reaches**2)
                - reflected_gaps**2,
                0,
            )
        )
        triangle_bound = np.minimum(
            distances(self.centers, other.centers) + radius_sums,
            max_norms + other.reaches,
        )
        return BOUND_SAFETY_FACTOR * np.minimum(parallelogram_bound, triangle_bound)


def find_farthest_pair(
    a: np.ndarray, b: np.ndarray, min_distance: float = 0.0
) -> tuple[int, int]:
    """Return the row indices of the farthest pair between two sets of offsets.

    May return an arbitrary pair if none is at least ``min_distance`` apart.
    """
    if len(a) * len(b) <= POINTS_PER_BALL**2:
        return _brute_force_farthest_pair(a, b)[1:]
    a_balls, a_labels, a_outermost = a_split = _split_into_balls(a)
    b_balls, b_labels, b_outermost = a_split if a is b else _split_into_balls(b)
    dist, row, column = _brute_force_farthest_pair(a[a_outermost], b[b_outermost])
    best = (dist, a_outermost[row], b_outermost[column])
    bounds = a_balls.farthest_from(b_balls)
    if a is b:
        bounds = np.triu(bounds)
    for ball in np.argsort(-bounds.max(axis=1)):
        is_candidate = (bounds[ball] >= min_distance) & (bounds[ball] > best[0])
        if not is_candidate.any():
            break
        rows = np.flatnonzero(a_labels == ball)
        columns = np.flatnonzero(is_candidate[b_labels])
        dist, row, column = _brute_force_farthest_pair(a[rows], b[columns])
        best = max(best, (dist, rows[row], columns[column]))
    return best[1:]


def _split_into_balls(
    offsets: np.ndarray,
) -> tuple[BoundingBalls, np.ndarray, np.ndarray]:
    rows = np.arange(len(offsets))
    tree = SplitTree.fit(
        offsets, rows, ((len(rows) - 1) // POINTS_PER_BALL).bit_length()
    )
    leaf_nodes, labels = np.unique(tree.leaves(offsets, rows), return_inverse=True)
    balls, outermost = BoundingBalls.around(offsets, labels, tree.vectors[leaf_nodes])
    return balls, labels, outermost


def _brute_force_farthest_pair(a: np.ndarray, b: np.ndarray) -> tuple[float, int, int]:
    best = (-1.0, 0, 0)
    half_sq_norms = np.vecdot(b, b) / 2
    for rows in row_slices(len(a), len(b)):
        columns = (half_sq_norms - a[rows] @ b.T).argmax(axis=1)
        dists = lengths(a[rows] - b[columns])
        best = max(
            best, (dists.max(), rows.start + dists.argmax(), columns[dists.argmax()])
        )
    return best


def _choose_split_direction(offsets: np.ndarray) -> np.ndarray:
    """Approximate the direction of maximum variance, or return zero if splitting by norm gives tighter bounds."""
    centered = offsets - offsets.mean(axis=0)
    radii = lengths(centered)
    direction = centered[radii.argmax()] / (radii.max() or 1)
    for _ in range(2):
        direction = centered @ direction @ centered
        direction = direction / (lengths(direction) or 1)
    return direction * (
        np.var(centered @ direction) > 2 * np.std(lengths(offsets)) * radii.mean()
    )


def _compute_split_keys(offsets: np.ndarray, directions: np.ndarray) -> np.ndarray:
    return np.where(
        directions.any(axis=-1), (offsets * directions).sum(axis=-1), lengths(offsets)
    )
