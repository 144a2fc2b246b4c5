"""Eigenvectors and singular vectors of large sparse matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from tastegrid.jobs.matrices import (
    publish_deflation,
    publish_eigenpairs,
    publish_rating_svd,
    reduce_matrix,
)
from tastegrid.operators import spectral
from tastegrid.operators.feedback import implicit_positives, latest_ratings
from tastegrid.operators.sparse import (
    SparseMatrix,
    deflate,
    rayleigh_quotients,
    sum_upper_triangle,
)
from tastegrid.plans.joins import lookup
from tastegrid.plans.staging import new_scratch_path, create_small_table, stage
from tastegrid.queries import inputs
from tastegrid.sources.tables import read_table

NUM_COMPONENTS = 5


def power_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dominant eigenvector and eigenvalue of the symmetric matrix."""
    eigenpairs = spectral.power_iteration(_read_symmetric_matrix(spark, data_dir))
    return (
        publish_eigenpairs(eigenpairs, new_scratch_path(spark, "dominant"))
        .read("vectors")
        .drop("component")
    )


def top_eigenpairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five largest-magnitude eigenpairs of the symmetric matrix."""
    eigenpairs = spectral.leading_eigenpairs(
        [_read_symmetric_matrix(spark, data_dir)], NUM_COMPONENTS
    )
    return publish_eigenpairs(eigenpairs, new_scratch_path(spark, "eigenpairs")).read(
        "vectors"
    )


def rayleigh_quotient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Rayleigh quotient and residual for two cheap trial vectors: all ones and the row sums."""
    matrix = _read_symmetric_matrix(spark, data_dir)
    trial_vectors = matrix.entries.groupBy(expr("i AS idx")).agg(
        expr("array(1D, sum(value)) AS vec")
    )
    ones_result, row_sums_result = rayleigh_quotients(matrix, trial_vectors, 2)
    results = [("ones", *ones_result), ("row_sums", *row_sums_result)]
    return create_small_table(
        spark, results, "trial string, quotient double, residual double"
    )


def deflate_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deflate the matrix by its dominant eigenpair and return the residual of each stored entry."""
    matrix = _read_symmetric_matrix(spark, data_dir)
    eigenpairs = spectral.power_iteration(matrix)
    publish_eigenpairs(eigenpairs, new_scratch_path(spark, "removed"))
    return deflate(
        matrix.upper_half(),
        eigenpairs.values.sum(),
        eigenpairs.vectors.select("idx", "get(vec, 0) AS entry"),
    )


def deflate_by_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deflate the matrix along its row-sum vector and return the residual of each stored entry."""
    matrix = _read_symmetric_matrix(spark, data_dir)
    row_sums = matrix.entries.groupBy(expr("i AS idx")).agg(expr("sum(value) AS entry"))
    return publish_deflation(
        matrix, row_sums, new_scratch_path(spark, "deflated")
    ).read("cells")


def cooccurrence_eigenvector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item eigenvector centrality from the user-item matrix, without materializing the co-occurrence matrix."""
    interactions = SparseMatrix.of(
        inputs.positives(spark, data_dir), "user_id", "item_id", "1"
    )
    entries = spectral.leading_eigenpairs(
        [interactions.transposed, interactions], 1, is_nonnegative=True
    ).entries()
    return entries.selectExpr(
        "idx AS item_id", "greatest(entry, 0) AS centrality", "eigenvalue"
    )


def rating_svd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's loadings on the five leading singular vectors of the mean-centered rating matrix."""
    version = publish_rating_svd(
        inputs.utility(spark, data_dir).df,
        NUM_COMPONENTS,
        new_scratch_path(spark, "rating-svd"),
    )
    exploded = version.read("item_factors").selectExpr(
        "item_id", "posexplode(vec) AS (n, loading)"
    )
    loadings = exploded.selectExpr("n + 1 AS component", "item_id", "loading")
    return loadings.join(broadcast(version.read("singular_values")), "component")


def svd_request_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each requested pair's rating as the user mean plus the rank-five approximation of the centered matrix."""
    utility = inputs.utility(spark, data_dir).df
    factors = spectral.truncated_svd(
        SparseMatrix.of(utility, "user_id", "item_id", "centered"), NUM_COMPONENTS
    )
    means = stage(utility.select("user_id", "user_mean").distinct())
    pairs = lookup(
        implicit_positives(read_table(spark, data_dir, "score_requests")),
        means,
        "user_id",
    )
    scored = factors.cells(pairs, "user_id", "item_id", "cell")
    return scored.selectExpr(
        "user_id", "item_id", "user_mean", "user_mean + cell AS score"
    )


def wide_pca_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-component PCA on the raw ratings of the full catalog and return item loadings and user scores."""
    ratings = latest_ratings(inputs.rating_log(spark, data_dir)).selectExpr(
        "user_id", "item_id", "rating"
    )
    version = reduce_matrix(
        ratings.toDF("id", "dim", "value"),
        NUM_COMPONENTS,
        new_scratch_path(spark, "wide-pca"),
    )
    user_vectors = version.read("reduced").selectExpr("'user' AS side", "id", "vec")
    all_vectors = user_vectors.union(
        version.read("columns").selectExpr("'item'", "dim", "weights")
    )
    exploded = all_vectors.selectExpr(
        "side", "id", "posexplode(vec) AS (n, value)"
    ).selectExpr("*", "n + 1 AS component")
    with_spectrum = exploded.join(broadcast(version.read("spectrum")), "component")
    return with_spectrum.select(
        "side", "id", "component", "value", "singular_value", "energy"
    )


def _read_symmetric_matrix(spark: SparkSession, data_dir: str) -> SparseMatrix:
    return SparseMatrix.symmetric(
        sum_upper_triangle(read_table(spark, data_dir, "matrix_cells"))
    )
