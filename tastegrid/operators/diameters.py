"""Compute cluster diameters without an all-pairs comparison.

A few farthest-point passes give a lower bound on the diameter. By the triangle inequality, a longer pair must
have both endpoints far from any pivot. Only those candidate endpoints are shuffled, and a ball tree
(see ``ball_tree``) prunes most pairs among them, even if every point in the cluster is a candidate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr, lit

from tastegrid.functions.arrays import columns, distances, from_matrix, to_matrix
from tastegrid.functions.balls import BOUND_SAFETY_FACTOR
from tastegrid.functions.vectors import is_valid_vector, vector_sum
from tastegrid.operators.ball_tree import Frontier
from tastegrid.operators.centers import Centers, farthest_first_centers
from tastegrid.plans.joins import lookup
from tastegrid.plans.staging import create_small_table, stage

DIAMETER_SCHEMA = "k int, cluster_id int, n_points long, radius double, diameter double, point_a long, point_b long"


def cluster_diameters(
    points: DataFrame, centers: Centers, accuracy: float = 1.0
) -> DataFrame:
    """Return ``(cluster_id, n_points, radius, diameter, point_a, point_b)`` for each center.

    ``diameter`` is the distance between ``point_a`` and ``point_b``. It is guaranteed to be at least ``accuracy``
    times the true diameter, so it is exact by default. Clusters with fewer than two points have a diameter of 0
    and null endpoints.
    """
    return _compute_diameters(
        _Clusterings(points, centers.vectors, [len(centers)]), accuracy
    ).drop("k")


def average_diameter(points: DataFrame, centers: Centers) -> DataFrame:
    """Assign points to their nearest center and return the mean diameter as one row. Empty clusters count as 0."""
    return cluster_diameters(points, centers).selectExpr(
        "int(count(1)) AS n_centers", "coalesce(avg(diameter), 0) AS average_diameter"
    )


def cluster_report(points: DataFrame, k: int) -> DataFrame:
    """Return one row per farthest-first center with its cluster's size and diameter.

    Every row includes ``requested_k`` and ``average_diameter``. Empty clusters count as 0 in the average.
    """
    centers = farthest_first_centers(points, k)
    diameters = cluster_diameters(points, centers)
    avg_diameter = diameters.selectExpr("coalesce(avg(diameter), 0)").first()[0]
    clusters = centers.table(points.sparkSession).join(diameters, "cluster_id")
    return clusters.select(
        "cluster_id", "id", "vec", "n_points", "diameter"
    ).withColumns({"requested_k": lit(k), "average_diameter": lit(avg_diameter)})


def diameter_by_k(points: DataFrame, centers: Centers, ks: Sequence[int]) -> DataFrame:
    """Return ``(k, n_centers, average_diameter, radius)`` using the first ``k`` centers, for each ``k`` in ``ks``.

    All values of ``k`` share the same passes over the data.
    """
    grouped_by_k = _compute_diameters(
        _Clusterings(points, centers.vectors, sorted(set(ks))), accuracy=1.0
    ).groupBy("k")
    return grouped_by_k.agg(
        expr("int(count(1)) AS n_centers"),
        expr("avg(diameter) AS average_diameter"),
        expr("max(radius) AS radius"),
    )


def group_diameters(
    df: DataFrame, group_column: str, dim: int, vec_column: str = "vec"
) -> DataFrame:
    """Return ``n_points`` and the exact ``diameter`` for each non-null value of ``group_column``.

    No centers are needed. Only vectors with exactly ``dim`` finite values count as points, and groups with fewer
    than two points have a diameter of 0. Every row includes the unweighted mean diameter as ``average_diameter``.
    """
    labeled = df.select(
        df[group_column].alias("label"),
        df[vec_column].cast("array<double>").alias("vec"),
    )
    labeled = labeled.where("label IS NOT NULL").withColumn(
        "is_point", is_valid_vector("vec", dim)
    )
    group_sizes = labeled.groupBy("label").agg(expr("count_if(is_point) AS n_points"))
    labels = stage(
        group_sizes.selectExpr("*", "monotonically_increasing_id() AS group")
    )
    points = lookup(labeled.where("is_point"), labels, "label").selectExpr(
        "group", "xxhash64(vec) AS id", "vec"
    )
    joined = labels.df.join(Frontier.of(points, dim).farthest_pairs(), "group", "left")
    result = stage(
        joined.selectExpr("label", "n_points", "nvl(diameter, 0) AS diameter"),
        mean="nvl(avg(diameter), 0)",
    )
    return result.df.withColumn(
        "average_diameter", lit(result.metrics["mean"])
    ).withColumnRenamed("label", group_column)


@dataclass
class _ClusterStats:
    """Running statistics for one cluster. ``reach`` holds the maximum distance from each pivot to any member."""

    n_points: int = 0
    radius: float = 0.0
    diameter: float = 0.0
    ends: tuple[int, int] | tuple[None, None] = (None, None)
    pivots: np.ndarray | None = None
    reach: np.ndarray | None = None

    def offer(self, distance: float, point_a: int, point_b: int) -> None:
        if distance > self.diameter:
            self.diameter, self.ends = distance, (
                min(point_a, point_b),
                max(point_a, point_b),
            )


@dataclass(frozen=True)
class _Clusterings:
    """Assignments of points to the nearest of the first ``k`` centers, for each ``k`` in ``ks``.

    Labels are recomputed on every pass, which is cheaper than materializing a labeled copy of the points.
    """

    points: DataFrame
    centers: np.ndarray
    ks: Sequence[int]

    def clusters(self) -> list[tuple[int, int]]:
        """Return all ``(k, cluster_id)`` pairs. A ``cluster`` key is an index into this list."""
        return [
            (k, cluster_id)
            for k in self.ks
            for cluster_id in range(min(k, len(self.centers)))
        ]

    def scan(
        self, pivots: Mapping[int, Sequence], func: Callable[..., dict], schema: str
    ) -> DataFrame:
        """Apply ``func(cluster_key, ids, vectors, pivot_distances)`` per batch to each cluster in ``pivots``."""
        centers = self.centers
        ks = self.ks
        cluster_keys = {pair: key for key, pair in enumerate(self.clusters())}

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                (ids,), vectors = columns(batch, "id"), to_matrix(
                    batch["vec"], centers.shape[1]
                )
                center_distances = distances(centers, vectors)
                for k in ks:
                    labels = center_distances[:k].argmin(axis=0)
                    for cluster_id in np.unique(labels):
                        if (key := cluster_keys[k, cluster_id]) in pivots:
                            row_indices = np.flatnonzero(labels == cluster_id)
                            pivot_distances = distances(
                                np.asarray(pivots[key]), vectors[row_indices]
                            )
                            result = pa.record_batch(
                                func(
                                    key,
                                    ids[row_indices],
                                    vectors[row_indices],
                                    pivot_distances,
                                )
                            )
                            yield result.append_column(
                                "cluster", pa.repeat(key, result.num_rows)
                            )

        return self.points.select("id", "vec").mapInArrow(
            scan_partition, f"{schema}, cluster long"
        )

    def sweep(self, pivots: Mapping[int, Sequence]) -> dict[tuple[int, int], Row]:
        """Collect the ``farthest`` point, point count, id range and vector sum per cluster key and pivot index."""
        schema = """pivot long, distance double, id long, vec array<double>,
                    n long, lowest long, highest long, total array<double>"""
        partials = self.scan(pivots, _find_farthest_from_pivots, schema).groupBy(
            "cluster", "pivot"
        )
        aggregated = partials.agg(
            expr("max(struct(distance, id, vec)) AS farthest"),
            expr("sum(n) AS n"),
            expr("struct(min(lowest), max(highest)) AS id_range"),
            vector_sum("total", self.centers.shape[1]).alias("total"),
        )
        return {(row["cluster"], row["pivot"]): row for row in aggregated.collect()}


def _compute_diameters(clusterings: _Clusterings, accuracy: float) -> DataFrame:
    if not 0 < accuracy <= 1:
        raise ValueError(f"accuracy must be above 0 and at most 1, not {accuracy}")
    clusters = _estimate_diameters(clusterings) if len(clusterings.centers) else {}
    # Only pairs longer than the cluster's cutoff matter, and no pair exceeds twice the maximum distance from a pivot.
    cutoffs = {key: cluster.diameter / accuracy for key, cluster in clusters.items()}
    cutoffs = {
        key: cutoff
        for key, cutoff in cutoffs.items()
        if cutoff < 2 * BOUND_SAFETY_FACTOR * clusters[key].reach.min()
    }
    if cutoffs:
        frontier = Frontier.of(
            _find_endpoint_candidates(clusterings, clusters, cutoffs),
            clusterings.centers.shape[1],
        )
        for key, *farthest_pair in frontier.farthest_pairs().collect():
            clusters[key].offer(*farthest_pair)
    rows = []
    for key, (k, cluster_id) in enumerate(clusterings.clusters()):
        cluster = clusters.get(key, _ClusterStats())
        rows.append(
            (
                k,
                cluster_id,
                cluster.n_points,
                cluster.radius,
                cluster.diameter,
                *cluster.ends,
            )
        )
    return create_small_table(clusterings.points.sparkSession, rows, DIAMETER_SCHEMA)


def _estimate_diameters(clusterings: _Clusterings) -> dict[int, _ClusterStats]:
    """Compute each cluster's size, diameter lower bound and two pivots: the centroid and a distant pair's midpoint."""
    initial_pivots = [
        [clusterings.centers[cluster_id]] for _, cluster_id in clusterings.clusters()
    ]
    pass1 = {
        key: row
        for (key, _), row in clusterings.sweep(dict(enumerate(initial_pivots))).items()
    }
    centroids = {key: np.divide(row.total, row.n) for key, row in pass1.items()}
    pass2 = clusterings.sweep(
        {key: [row.farthest.vec, centroids[key]] for key, row in pass1.items()}
    )
    midpoints = {
        key: np.add(row.farthest.vec, pass2[key, 0].farthest.vec) / 2
        for key, row in pass1.items()
    }
    pass3 = clusterings.sweep(
        {
            key: [
                pass2[key, 0].farthest.vec,
                pass2[key, 1].farthest.vec,
                midpoints[key],
            ]
            for key in pass1
        }
    )

    clusters = {}
    for key, row in pass1.items():
        clusters[key] = _ClusterStats(
            n_points=row.n,
            radius=row.farthest.distance,
            ends=tuple(row.id_range) if row.n > 1 else (None, None),
            pivots=np.array([centroids[key], midpoints[key]]),
            reach=np.array(
                [pass2[key, 1].farthest.distance, pass3[key, 2].farthest.distance]
            ),
        )
        for pivot in (0, 1):
            start = pass2[key, pivot].farthest
            end = pass3[key, pivot].farthest
            clusters[key].offer(end.distance, start.id, end.id)
    return clusters


def _find_farthest_from_pivots(
    _: int, ids: np.ndarray, vectors: np.ndarray, apart: np.ndarray
) -> dict:
    farthest_indices = apart.argmax(axis=1)
    n_pivots = len(apart)
    return {
        "pivot": np.arange(n_pivots),
        "distance": apart.max(axis=1),
        "id": ids[farthest_indices],
        "vec": from_matrix(vectors[farthest_indices]),
        "n": np.full(n_pivots, len(ids)),
        "lowest": np.full(n_pivots, ids.min()),
        "highest": np.full(n_pivots, ids.max()),
        "total": from_matrix(np.tile(vectors.sum(axis=0), (n_pivots, 1))),
    }


def _find_endpoint_candidates(
    clusterings: _Clusterings,
    clusters: dict[int, _ClusterStats],
    cutoffs: dict[int, float],
) -> DataFrame:
    """Return ``(id, vec, group)`` for points that could be an endpoint of a pair longer than their cluster's cutoff."""

    def filter_candidates(
        key: int, ids: np.ndarray, vectors: np.ndarray, apart: np.ndarray
    ) -> dict:
        is_candidate = (
            BOUND_SAFETY_FACTOR * (apart + clusters[key].reach[:, None]) >= cutoffs[key]
        ).all(axis=0)
        return {"id": ids[is_candidate], "vec": from_matrix(vectors[is_candidate])}

    candidates = clusterings.scan(
        {key: clusters[key].pivots for key in cutoffs},
        filter_candidates,
        "id long, vec array<double>",
    )
    return candidates.withColumnRenamed("cluster", "group")
