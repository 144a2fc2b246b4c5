"""Queries for point clustering, nearest neighbours and user segmentation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tastegrid.functions import vectors
from tastegrid.jobs import clustering
from tastegrid.operators import (
    centers,
    components,
    decomposition,
    diameters,
    feedback,
    nearest,
)
from tastegrid.operators.factors import NUM_FACTORS
from tastegrid.operators.matrices import valid_rows
from tastegrid.plans.staging import checkpoint, new_scratch_path
from tastegrid.queries import inputs
from tastegrid.sources.tables import read_table

NUM_CLUSTERS = 8
CLUSTER_COUNTS = [1, 2, 4, 8, 16, 32]
NUM_COVERING_CENTERS = 100


def cluster_diameter_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the points file and return the clusters with their average diameter."""
    file = inputs.TextFile.restore(spark, folder, "point_lines")
    output = new_scratch_path(spark, "clusters")
    version = clustering.cluster_points_file(
        spark, file.path, NUM_CLUSTERS, output, inputs.POINT_LINE_DIM
    )
    return file.renumber(
        version.read("clusters").withColumnRenamed("id", "line_no").drop("vec")
    )


def label_diameter_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact diameter of each label's embeddings and the average across labels."""
    embeddings = read_table(spark, folder, "embeddings")
    output = new_scratch_path(spark, "label-diameters")
    version = clustering.evaluate_grouping(
        embeddings, "label", output, inputs.EMBEDDING_DIM, "embedding"
    )
    return version.read("diameters")


def cluster_report(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the point table and report the centre coordinates and average diameter."""
    return diameters.cluster_report(
        inputs.points(spark, folder), NUM_CLUSTERS
    ).withColumnRenamed("id", "point_id")


def euclidean_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each point's distance from the global mean, revealing outliers likely to be selected as centres."""
    points = inputs.points(spark, folder)
    mean = lit(decomposition.column_means(points, inputs.POINT_DIM))
    distance = vectors.euclidean_distance("vec", "mean")
    return (
        points.withColumn("mean", mean)
        .select("id", distance)
        .toDF("point_id", "distance")
    )


def farthest_first_centers(spark: SparkSession, folder: str) -> DataFrame:
    """Select eight centres by farthest-first traversal, each with its distance to the nearest earlier centre."""
    cluster_centers = centers.farthest_first_centers(
        inputs.points(spark, folder), NUM_CLUSTERS
    )
    return cluster_centers.table(spark).selectExpr(
        "cluster_id", "id AS point_id", "gap"
    )


def assign_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each point to its nearest centre and report the distance."""
    version = clustering.label_points(
        inputs.points(spark, folder), NUM_CLUSTERS, new_scratch_path(spark, "labels")
    )
    return version.read("labels").selectExpr("id AS point_id", "cluster_id", "distance")


def cluster_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Count the points in each cluster, including empty clusters."""
    return centers.cluster_sizes(*_with_centers(inputs.points(spark, folder))).select(
        "cluster_id", "n_points"
    )


def cluster_diameters(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each cluster's size, radius and exact diameter."""
    return diameters.cluster_diameters(
        *_with_centers(inputs.points(spark, folder))
    ).drop("point_a", "point_b")


def cluster_diameters_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Find a pair of points in each cluster whose distance is at least 95% of the exact diameter."""
    estimates = diameters.cluster_diameters(
        *_with_centers(inputs.points(spark, folder)), accuracy=0.95
    )
    return estimates.selectExpr(
        "cluster_id", "n_points", "point_a", "point_b", "diameter"
    )


def average_diameter(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean diameter of the eight clusters."""
    return diameters.average_diameter(*_with_centers(inputs.points(spark, folder)))


def diameter_by_k(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the average diameter and maximum radius for each k in ``CLUSTER_COUNTS``."""
    points = inputs.points(spark, folder)
    cluster_centers = centers.farthest_first_centers(points, max(CLUSTER_COUNTS))
    return diameters.diameter_by_k(points, cluster_centers, CLUSTER_COUNTS)


def kcenter_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Run approximate k-center with 100 centres and return each cluster's exact size and radius."""
    points = inputs.points(spark, folder)
    sizes = centers.cluster_sizes(
        points, centers.approximate_centers(points, NUM_COVERING_CENTERS)
    )
    return sizes.selectExpr("cluster_id", "id AS point_id", "n_points", "radius")


def kmeans_refine(spark: SparkSession, folder: str) -> DataFrame:
    """Return the centroids after ten k-means iterations, with each cluster's size and sum of squared errors."""
    points = inputs.points(spark, folder)
    centroids = centers.refine_centers(
        points, centers.farthest_first_centers(points, NUM_CLUSTERS), iterations=10
    )
    clusters = centroids.table(spark).join(
        centers.cluster_sizes(points, centroids), "cluster_id"
    )
    return clusters.selectExpr(
        "cluster_id", "posexplode(vec) AS (dim, coordinate)", "n_points", "sse"
    )


def pca_then_cluster(spark: SparkSession, folder: str) -> DataFrame:
    """Project the points onto the first three principal components, then cluster them."""
    points = inputs.points(spark, folder)
    reduced = checkpoint(components.pca(points, 3).apply(points))
    return centers.assign_clusters(*_with_centers(reduced)).selectExpr(
        "id AS point_id", "cluster_id", "distance"
    )


def nearest_points_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Find five approximate nearest neighbours for each point."""
    return nearest.approximate_nearest_points(
        inputs.points(spark, folder), 5
    ).withColumnRenamed("id", "point_id")


def user_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Segment users by farthest-first clustering of the stored factors."""
    version = clustering.label_points(
        _read_user_points(spark, folder),
        NUM_CLUSTERS,
        new_scratch_path(spark, "segments"),
    )
    return version.read("labels").toDF(
        "user_id", "segment", "center_user_id", "distance"
    )


def segment_top_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five items per segment, ranked by the share of its users who interacted with them."""
    assignments = centers.assign_clusters(
        *_with_centers(_read_user_points(spark, folder))
    )
    members = assignments.selectExpr("id AS user_id", "cluster_id AS segment")
    return feedback.segment_top_items(inputs.positives(spark, folder), members)


def _with_centers(points: DataFrame) -> tuple[DataFrame, centers.Centers]:
    return points, centers.farthest_first_centers(points, NUM_CLUSTERS)


def _read_user_points(spark: SparkSession, folder: str) -> DataFrame:
    return valid_rows(read_table(spark, folder, "user_factors"), "user_id", NUM_FACTORS)
