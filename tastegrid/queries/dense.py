"""Queries for dense matrix decomposition and projection."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tastegrid.jobs import matrices as jobs
from tastegrid.operators import components, decomposition, matrices, pairwise
from tastegrid.operators.decomposition import Summary
from tastegrid.operators.factors import NUM_FACTORS
from tastegrid.operators.feedback import latest_ratings
from tastegrid.plans.joins import filter_by_selection
from tastegrid.plans.staging import new_scratch_path, create_small_table
from tastegrid.queries import inputs
from tastegrid.sources.tables import read_table

RANK = 5
RECONSTRUCTION_RANKS = (2, 8, 20)


def matrix_analysis_job(spark: SparkSession, folder: str) -> DataFrame:
    """Report the small matrix's spectrum, retained energy and PCA vs. random projection results at each rank."""
    return jobs.analyze_matrix(
        inputs.read_small_matrix(spark, folder), new_scratch_path(spark, "analysis")
    ).read("summary")


def matrix_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the non-zero entries of the point matrix."""
    return matrices.matrix_entries(inputs.points(spark, folder)).withColumnRenamed(
        "id", "point_id"
    )


def gram_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise dot products between the columns of the point matrix."""
    return matrices.gram_matrix(inputs.points(spark, folder))


def row_gram_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise dot products between the rows of the small matrix."""
    return pairwise.row_gram_matrix(inputs.read_small_matrix(spark, folder))


def pairwise_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise distances between the rows of the small matrix."""
    return pairwise.pairwise_distances(inputs.read_small_matrix(spark, folder))


def svd_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the U, S and V entries of the point matrix's thin SVD in long format."""
    version = jobs.publish_svd(
        inputs.points(spark, folder), new_scratch_path(spark, "svd")
    )
    u, v = (
        matrices.matrix_cells(version.read(name)).selectExpr(
            f"upper('{name}')", "id", "dim + 1", "value"
        )
        for name in "uv"
    )
    s = version.read("singular_values").selectExpr("'S'", "0L", "k", "singular_value")
    return u.union(s).union(v).toDF("factor", "idx", "component", "value")


def low_rank_approximation(spark: SparkSession, folder: str) -> DataFrame:
    """Return every cell of the best rank-5 approximation of the point matrix."""
    points = inputs.points(spark, folder)
    reconstructed = decomposition.low_rank_approximation(
        points, components.svd(points), RANK
    )
    return matrices.matrix_cells(reconstructed).withColumnRenamed("id", "point_id")


def restore_from_svd(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct every cell of the point matrix at ranks 2, 8 and 20 using only its stored SVD."""
    version = jobs.publish_svd(
        inputs.points(spark, folder), new_scratch_path(spark, "svd")
    )
    svd_tables = [version.read(name) for name in ("u", "singular_values", "v")]
    reconstructions = [
        matrices.matrix_cells(decomposition.restore_rows(*svd_tables, k)).selectExpr(
            f"{k} AS k", "*"
        )
        for k in RECONSTRUCTION_RANKS
    ]
    return reduce(lambda a, b: a.union(b), reconstructions).withColumnRenamed(
        "id", "point_id"
    )


def energy_retained(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the point matrix's retained energy and reconstruction error at each rank."""
    return decomposition.energy_retained(
        spark, components.svd(inputs.points(spark, folder))
    )


def center_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Subtract the column mean from every cell of the point matrix."""
    centered = decomposition.center_columns(
        inputs.points(spark, folder), inputs.POINT_DIM
    )
    return matrices.matrix_cells(centered).withColumnRenamed("id", "point_id")


def pca_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Project each point onto the first five principal components."""
    points = inputs.points(spark, folder)
    version = jobs.publish_projection(
        points, components.pca(points, RANK), new_scratch_path(spark, "pca")
    )
    return _vector_to_columns(version.read("projected"), "pc")


def random_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Reduce the points to five dimensions with a Gaussian random projection."""
    projection = decomposition.random_projection(inputs.POINT_DIM, RANK)
    return _vector_to_columns(projection.apply(inputs.points(spark, folder)), "r")


def distance_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate the small matrix's pairwise distances before and after dropping each column."""
    matrix = inputs.read_small_matrix(spark, folder)
    n_rows = matrix.count()
    identity = np.eye(inputs.MATRIX_DIM)
    projections = [np.delete(identity, dim, axis=1) for dim in range(inputs.MATRIX_DIM)]
    results = [
        (dim, n_rows**2, r)
        for dim, r in enumerate(
            pairwise.distance_correlations(matrix, n_rows, projections)
        )
    ]
    return create_small_table(
        spark, results, "dropped_dim int, n_pairs long, correlation double"
    )


def reduced_distance_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how well the stored user factors preserve distances between the target users' raw rating vectors."""
    target_log = filter_by_selection(
        inputs.rating_log(spark, folder), inputs.target_users(spark, folder), "user_id"
    )
    ratings = latest_ratings(target_log).selectExpr(
        "user_id AS id", "item_id AS dim", "rating AS value"
    )
    factors = matrices.valid_rows(
        read_table(spark, folder, "user_factors"), "user_id", NUM_FACTORS
    )
    return jobs.audit_reduction(
        ratings, factors, new_scratch_path(spark, "reduction")
    ).read("summary")


def compare_projections(spark: SparkSession, folder: str) -> DataFrame:
    """Compare PCA with random projection over all row pairs of the small matrix."""
    matrix = inputs.read_small_matrix(spark, folder)
    return pairwise.compare_projections(matrix, Summary.of(matrix), range(1, RANK + 1))


def compare_projections_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compare PCA with random projection by estimated correlation, as there are too many points to use all pairs."""
    points = inputs.points(spark, folder)
    estimator = pairwise.estimate_distance_correlations
    return pairwise.compare_projections(
        points, Summary.of(points), range(1, RANK + 1), correlate=estimator
    )


def embedding_compression(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each embedding's reconstruction error at the smallest rank that retains 90% of the energy."""
    vectors = matrices.valid_rows(
        read_table(spark, folder, "embeddings"),
        "vec_id",
        inputs.EMBEDDING_DIM,
        "embedding",
    )
    version = jobs.compress_vectors(vectors, new_scratch_path(spark, "compressed"))
    return version.read("errors").withColumnRenamed("id", "vec_id")


def _vector_to_columns(df: DataFrame, prefix: str) -> DataFrame:
    return df.selectExpr(
        "id AS point_id", *(f"vec[{n}] AS {prefix}{n + 1}" for n in range(RANK))
    )
