"""Clustering jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tastegrid.jobs.ingest import write_points
from tastegrid.operators.centers import assign_clusters, farthest_first_centers
from tastegrid.operators.diameters import cluster_report, group_diameters
from tastegrid.operators.matrices import infer_vector_dim
from tastegrid.sources.formats import read_points
from tastegrid.sources.store import VersionedStore, Version, publish_tables

# Template for the three-line clustering report.
REPORT_TEMPLATE = (
    "k={k}\nInitial centroids: {centers}\nAverage diameter: {average:.6f}\n"
)


def cluster_points_file(
    spark: SparkSession, path: str, k: int, output: str, dim: int | None = None
) -> Version:
    """Cluster a points file, and publish ``clusters``, ``report.txt``, ``points`` and ``quarantine``.

    A point's id is its line number.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    with VersionedStore(spark, output).publish(k=k) as version:
        points = write_points(read_points(spark, path, dim), version)
        clusters = sorted(
            version.write("clusters", cluster_report(points, k)).collect()
        )
        avg_diameter = clusters[0]["average_diameter"] if clusters else 0.0
        centers = [tuple(cluster["vec"]) for cluster in clusters]
        version.write_text(
            "report.txt",
            REPORT_TEMPLATE.format(k=k, centers=centers, average=avg_diameter),
        )
    return version


def label_points(points: DataFrame, k: int, output: str) -> Version:
    """Publish ``k`` farthest-first ``centers``, and ``labels (id, cluster_id, center_id, distance)``."""
    centers = farthest_first_centers(points, k)
    centers_df = centers.table(points.sparkSession)
    center_ids = broadcast(centers_df.selectExpr("cluster_id", "id AS center_id"))
    labels = assign_clusters(points, centers).join(center_ids, "cluster_id")
    return publish_tables(
        output,
        centers=centers_df,
        labels=labels.selectExpr("id", "cluster_id", "center_id", "distance"),
    )


def evaluate_grouping(
    df: DataFrame,
    group_column: str,
    output: str,
    dim: int | None = None,
    vec_column: str = "vec",
) -> Version:
    """Publish the exact ``diameters`` of precomputed groups, and their average.

    Only vectors with ``dim`` finite values are included. ``dim`` defaults to the most common vector dimension.
    """
    dim = dim or infer_vector_dim(df, vec_column)
    return publish_tables(
        output, diameters=group_diameters(df, group_column, dim, vec_column)
    )
