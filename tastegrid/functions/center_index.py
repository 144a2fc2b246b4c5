"""Executor-side exact nearest-neighbor search over a large set of centers.

The ``n`` centers are grouped into about ``sqrt(n)`` inverted lists, each with a coarse centroid (its *leader*). A
query first probes the list of its nearest leader. By the triangle inequality (Elkan, 2003), any other list can be
pruned if its bounding ball, or its leader's side of the bisecting plane, is farther away than the best match so far.
"""

from __future__ import annotations

import math

import numpy as np

from tastegrid.functions.arrays import distances, row_slices

# Brute-force search is fastest up to this many centers.
MAX_FLAT_INDEX_SIZE = 64
LEADER_ITERATIONS = 3

# Error tolerance for squared distances computed by matrix product, relative to the squared norms involved.
DOT_PRODUCT_TOLERANCE = 1e-12


class CenterIndex:
    """Nearest-center index with results bit-identical to brute force. ``measured`` counts the pairs evaluated."""

    def __init__(self, centers: np.ndarray) -> None:
        self.centers = centers
        self.measured = 0
        self._files = []
        if len(centers) <= MAX_FLAT_INDEX_SIZE:
            return
        self._origin = centers.mean(axis=0)
        self._offsets = centers - self._origin
        # Deduplicate centers, keeping the first, since ties go to the lowest index.
        unique_ids = np.sort(np.unique(centers, axis=0, return_index=True)[1])
        leaders = self._offsets[unique_ids[:: math.isqrt(len(unique_ids))]]
        for _ in range(LEADER_ITERATIONS):
            batches = (
                self._offsets[unique_ids[rows]]
                for rows in row_slices(len(unique_ids), len(leaders))
            )
            nearest = np.concatenate(
                [
                    _approx_squared_distances(batch, leaders).argmin(axis=1)
                    for batch in batches
                ]
            )
            used_ids, list_ids = np.unique(nearest, return_inverse=True)
            self._leaders = leaders[used_ids]
            self._files = [unique_ids[list_ids == i] for i in range(len(used_ids))]
            leaders = np.array(
                [self._offsets[members].mean(axis=0) for members in self._files]
            )
        member_dists = [
            distances(leader[None], self._offsets[ids])
            for leader, ids in zip(self._leaders, self._files)
        ]
        self._radii, self._between = np.array(
            [dists.max() for dists in member_dists]
        ), distances(*[self._leaders] * 2)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of and distance to each point's nearest center. Ties go to the lowest index."""
        if not self._files:
            dists = distances(self.centers, points)
            return dists.argmin(axis=0), dists.min(axis=0)
        labels = np.zeros(len(points), np.int64)
        min_dists = np.full(len(points), np.inf)
        offsets = points - self._origin
        tol = (
            DOT_PRODUCT_TOLERANCE
            * (
                np.vecdot(offsets, offsets)
                + np.vecdot(self._offsets, self._offsets).max()
            )[:, None]
        )

        def probe_lists(probe_mask: np.ndarray) -> None:
            for members, query_mask in zip(
                self._files, np.ascontiguousarray(probe_mask.T)
            ):
                rows = np.flatnonzero(query_mask)
                sq_dists = _approx_squared_distances(
                    offsets[rows], self._offsets[members]
                )
                is_candidate = (
                    sq_dists
                    <= np.minimum(sq_dists.min(axis=1), min_dists[rows] ** 2)[:, None]
                    + tol[rows]
                )
                row, column = np.nonzero(is_candidate)
                self._offer(points, rows[row], members[column], labels, min_dists)
                self.measured += sq_dists.size

        sq_dists = _approx_squared_distances(offsets, self._leaders)
        nearest_leader = sq_dists.argmin(axis=1)
        is_nearest = nearest_leader[:, None] == np.arange(len(self._leaders))
        probe_lists(is_nearest)
        ball_is_near = sq_dists <= (min_dists[:, None] + self._radii) ** 2 + 4 * tol
        plane_is_near = (
            sq_dists - sq_dists[is_nearest][:, None]
            <= 2 * min_dists[:, None] * self._between[nearest_leader] + 4 * tol
        )
        probe_lists(ball_is_near & plane_is_near & ~is_nearest)
        self.measured += sq_dists.size
        return labels, min_dists

    def _offer(
        self,
        points: np.ndarray,
        rows: np.ndarray,
        center_ids: np.ndarray,
        labels: np.ndarray,
        min_dists: np.ndarray,
    ) -> None:
        """Rescore candidates by direct subtraction, updating ``labels`` and ``min_dists`` in place if better."""
        dists = np.sqrt(
            np.square(points[rows] - self.centers[center_ids]).cumsum(axis=1)[:, -1]
        )
        order = np.lexsort((center_ids, dists, rows))
        best_per_row = order[np.diff(rows[order], prepend=-1) > 0]
        rows = rows[best_per_row]
        center_ids = center_ids[best_per_row]
        dists = dists[best_per_row]
        is_better = (dists < min_dists[rows]) | (dists == min_dists[rows]) & (
            center_ids < labels[rows]
        )
        labels[rows[is_better]], min_dists[rows[is_better]] = (
            center_ids[is_better],
            dists[is_better],
        )


def _approx_squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.vecdot(a, a)[:, None] + np.vecdot(b, b) - a @ (2 * b.T)
