"""Farthest-first centre selection (Gonzalez, 1985), cluster assignment, and k-means refinement.

Points are ``(id, vec)`` rows of equal dimension. Distances are Euclidean, and ties are broken by lowest point id or
lowest cluster id. The points are scanned several times, so checkpoint them first if they are expensive to recompute.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr

from tastegrid.functions.arrays import (
    columns,
    distances,
    from_matrix,
    lengths,
    to_matrix,
)
from tastegrid.functions.center_index import CenterIndex
from tastegrid.functions.vectors import vector_sum
from tastegrid.plans.folding import tree_reduce
from tastegrid.plans.staging import create_small_table

CENTER_SCHEMA = "cluster_id int, id long, vec array<double>, gap double"

# Number of farthest points a pass returns per traversal step. The extra candidates help predict later steps.
CANDIDATES_PER_STEP = 16


@dataclass(frozen=True)
class Centers:
    """Cluster centres ordered by cluster id. A ``gap`` is the distance to the nearest previously selected centre."""

    ids: np.ndarray
    vectors: np.ndarray
    gaps: np.ndarray

    def __len__(self) -> int:
        return len(self.ids)

    def __getitem__(self, key: slice | np.ndarray) -> Centers:
        return Centers(self.ids[key], self.vectors[key], self.gaps[key])

    def in_id_order(self) -> Centers:
        return self[np.argsort(self.ids)]

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the centres as ``(cluster_id, id, vec, gap)`` rows. The first selected centre has a null gap."""
        gaps = [gap if np.isfinite(gap) else None for gap in self.gaps]
        return create_small_table(
            spark,
            list(zip(range(len(self)), self.ids, self.vectors, gaps)),
            CENTER_SCHEMA,
        )


def farthest_first_centers(points: DataFrame, k: int) -> Centers:
    """Select centres by exact farthest-first traversal, starting from the lowest id.

    Returns ``min(k, point count)`` centres, padded with the first point if there are too few distinct vectors.
    """
    centers = _search_centers(points, k, slack=0.0)
    if 0 < len(centers) < k:
        n_missing = points.limit(k).count() - len(centers)
        padded = centers[np.r_[np.arange(len(centers)), np.zeros(n_missing, int)]]
        return replace(padded, gaps=np.r_[centers.gaps, np.zeros(n_missing)])
    return centers


def approximate_centers(points: DataFrame, k: int, slack: float = 0.1) -> Centers:
    """Select up to ``k`` distinct centres, ordered by id, usually in two passes regardless of ``k``.

    Each point's distance to its nearest centre is at most ``1 + slack`` times the minimum distance between centres,
    so the radius is within a factor of ``2 * (1 + slack)`` of optimal.
    """
    return _search_centers(points, k, slack).in_id_order()


def spread_out(points: pa.Table, size: int) -> pa.Table:
    """Select a coreset of at most ``size`` points from an in-memory table by farthest-first traversal."""
    return points.filter(
        np.isin(columns(points, "id")[0], farthest_first_traversal(points, size).ids)
    )


def farthest_first_traversal(points: pa.Table, k: int) -> Centers:
    """Select up to ``k`` farthest-first centres from an in-memory table, stopping when only duplicates remain."""
    if not points.num_rows:
        return Centers(np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0))
    points = points.sort_by("id")
    vectors = to_matrix(points["vec"])
    centred = np.asfortranarray(vectors - vectors[0])
    squared_norms = lengths(centred) ** 2 * (1 - 1e-9)
    min_distances = np.full(len(vectors), np.inf)
    selected, gaps = [], []
    while len(selected) < k and min_distances[farthest := min_distances.argmax()] > 0:
        selected.append(farthest)
        gaps.append(min_distances[farthest])
        # One matrix-vector product gives lower bounds; compute exact distances only for points they cannot prune.
        lower_bounds = squared_norms + (
            squared_norms[farthest] - centred @ (2 * centred[farthest])
        )
        candidates = np.flatnonzero(~(lower_bounds > min_distances * min_distances))
        exact_distances = np.sqrt(
            np.square(vectors[candidates] - vectors[farthest]).cumsum(axis=1)[:, -1]
        )
        min_distances[candidates] = np.minimum(
            min_distances[candidates], exact_distances
        )
    return Centers(
        columns(points, "id")[0][selected], vectors[selected], np.array(gaps)
    )


def assign_clusters(points: DataFrame, centers: Centers) -> DataFrame:
    """Add the nearest centre's ``cluster_id`` and ``distance`` to batch or streaming points, without a shuffle.

    Large sets of centres are indexed, so each point is compared with only a small fraction of them.
    """
    index = CenterIndex(centers.vectors)

    @arrow_udf("cluster_id int, distance double")
    def find_nearest_center(vec: pa.Array) -> pa.Array:
        labels, min_distances = index.nearest(to_matrix(vec, index.centers.shape[1]))
        return pa.StructArray.from_arrays(
            [labels.astype(np.int32), min_distances], ["cluster_id", "distance"]
        )

    return points.withColumn("_nearest", find_nearest_center("vec")).selectExpr(
        *points.columns, "_nearest.*"
    )


def cluster_sizes(points: DataFrame, centers: Centers) -> DataFrame:
    """Return ``(cluster_id, id, n_points, radius, sse)`` for every centre, including empty clusters."""
    by_cluster = assign_clusters(points, centers).groupBy("cluster_id")
    stats = by_cluster.agg(
        expr("count(1) AS n_points"),
        expr("max(distance) AS radius"),
        expr("sum(distance * distance) AS sse"),
    )
    clusters = centers.table(points.sparkSession).select("cluster_id", "id")
    return clusters.join(stats, "cluster_id", "left").fillna(0)


def refine_centers(points: DataFrame, centers: Centers, iterations: int) -> Centers:
    """Run Lloyd's k-means, moving each centre to its cluster mean. Centres of empty clusters are unchanged."""
    for _ in range(iterations if len(centers) else 0):
        updated = centers.vectors.copy()
        partial_sums = points.select("vec").mapInArrow(
            partial(_sum_vectors_by_cluster, index=CenterIndex(centers.vectors)),
            "cluster_id long, n long, total array<double>",
        )
        sums = partial_sums.groupBy("cluster_id").agg(
            F.sum("n"), vector_sum("total", updated.shape[1])
        )
        for cluster_id, n_points, total in sums.collect():
            updated[cluster_id] = np.array(total) / n_points
        if np.array_equal(updated, centers.vectors):
            break
        centers = replace(centers, vectors=updated)
    return centers


def _search_centers(points: DataFrame, k: int, slack: float) -> Centers:
    """Estimate all centres from a small candidate pool, validate them in one pass, and repeat until convergence.

    Each pass adds the true farthest points for every traversal step to the pool. If the estimate is unchanged, it is
    the exact traversal; otherwise at least one more step is now correct, so at most ``k`` validation passes are needed.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    points = points.select("id", "vec")
    pool = tree_reduce(points, partial(spread_out, size=4 * k + 32))
    estimate = farthest_first_traversal(pool, k)
    while len(estimate):
        candidates = tree_reduce(
            points, partial(_find_candidate_centers, centers=estimate.vectors)
        )
        pool = pa.concat_tables([pool, candidates])
        revised = farthest_first_traversal(pool, k)
        if np.array_equal(revised.ids, estimate.ids):
            break
        radius = (
            distances(estimate.vectors, to_matrix(candidates["vec"])).min(axis=0).max()
        )
        if slack and len(estimate) == k and radius <= (1 + slack) * estimate.gaps[-1]:
            break
        estimate = revised
    return estimate


def _find_candidate_centers(points: pa.Table, centers: np.ndarray) -> pa.Table:
    """Return the points that are among the farthest from any prefix of ``centers``."""
    points = points.sort_by("id")
    min_distances = np.minimum.accumulate(distances(centers, to_matrix(points["vec"])))
    top_indices = np.argpartition(
        -min_distances, min(CANDIDATES_PER_STEP, points.num_rows - 1)
    )[:, :CANDIDATES_PER_STEP]
    return points.take(np.union1d(min_distances.argmax(axis=1), top_indices))


def _sum_vectors_by_cluster(
    batches: Iterator[pa.RecordBatch], index: CenterIndex
) -> Iterator[pa.RecordBatch]:
    centers = index.centers
    counts = np.zeros(len(centers), np.int64)
    totals = np.zeros(centers.shape)
    for batch in batches:
        vectors = to_matrix(batch["vec"], centers.shape[1])
        labels, _ = index.nearest(vectors)
        counts += np.bincount(labels, minlength=len(centers))
        totals += np.column_stack(
            [np.bincount(labels, column, len(centers)) for column in vectors.T]
        )
    nonempty = np.flatnonzero(counts)
    yield pa.record_batch(
        {
            "cluster_id": nonempty,
            "n": counts[nonempty],
            "total": from_matrix(totals[nonempty]),
        }
    )
