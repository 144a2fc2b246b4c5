"""Tests for dense and sparse decompositions on reference matrices and numerical edge cases."""

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from tastegrid.functions.vectors import dot
from tastegrid.jobs.matrices import analyze_matrix, compress_vectors, publish_projection
from tastegrid.operators import components, decomposition, matrices, spectral
from tastegrid.operators.decomposition import Projection, Summary
from tastegrid.operators.sparse import SparseMatrix
from tastegrid.plans.staging import create_small_table
from tastegrid.sources.tables import SCHEMAS
from tests.brute_force import distance_correlation, leading_eigenpairs
from tests.support import (
    to_sorted_pandas,
    points_of,
    collect_sorted_rows,
    collect_vectors,
)

# A symmetric matrix with one negative eigenvalue, and a tall matrix to catch accidental transposes.
SQUARE = np.array(
    [
        [8, 2, 1, 0, 2],
        [2, 3, 0, 6, 0],
        [1, 0, 4, 0, 0],
        [0, 6, 0, 8, 1],
        [2, 0, 0, 1, 7],
    ],
    float,
)
TALL = np.array([[1, 2], [2, 1], [3, 4], [4, 3]], float)


def create_cells_df(spark, matrix, mask):
    return create_small_table(
        spark,
        [(i, j, matrix[i, j]) for i, j in np.argwhere(mask)],
        SCHEMAS["matrix_cells"],
    )


def symmetric(spark, matrix):
    return SparseMatrix.symmetric(
        create_cells_df(
            spark, matrix, np.triu(matrix != 0) | np.eye(len(matrix), dtype=bool)
        )
    )


def test_analyze_square_matrix(spark, tmp_path):
    version = analyze_matrix(points_of(spark, SQUARE), str(tmp_path))
    summary = to_sorted_pandas(version.read("summary"))
    assert_allclose(
        summary["singular_value"],
        [12.652982, 9.122303, 5.893697, 3.737778, 1.406761],
        atol=1e-6,
    )
    assert_allclose(
        summary["energy"], [0.544551, 0.827600, 0.945748, 0.993269, 1], atol=1e-6
    )
    assert_allclose(
        summary["pca_correlation"], [0.789763, 0.920225, 0.999244, 1, 1], atol=1e-6
    )
    reconstructed = np.stack(
        to_sorted_pandas(version.read("approximations"), "k", "id")["vec"]
    ).reshape(5, 5, 5)
    errors = np.linalg.norm(reconstructed - SQUARE, axis=(1, 2))
    assert_allclose(errors, [11.571605, 7.119384, 3.993741, 1.406761, 0], atol=1e-6)
    first_component = collect_vectors(version.read("pca").where("k = 1")).ravel()
    assert_allclose(
        first_component,
        [-4.438880, 3.515361, -2.498826, 6.846298, -3.423954],
        atol=1e-6,
    )


def test_analyze_tall_matrix(spark, tmp_path):
    version = analyze_matrix(points_of(spark, TALL), str(tmp_path))
    assert collect_sorted_rows(version.read("column_gram")) == [
        (0, 0, 30),
        (0, 1, 28),
        (1, 0, 28),
        (1, 1, 30),
    ]
    assert collect_sorted_rows(version.read("row_gram")) == [
        (a, b, TALL[a] @ TALL[b]) for a in range(4) for b in range(a, 4)
    ]
    assert_allclose(
        to_sorted_pandas(version.read("eigenvalues"), "gram", "k")["eigenvalue"],
        [58, 2, 58, 2],
    )
    u = collect_vectors(version.read("u"))
    v = collect_vectors(version.read("v"))
    assert_allclose(
        u
        * to_sorted_pandas(version.read("singular_values"))["singular_value"].to_numpy()
        @ v.T,
        TALL,
    )
    assert_allclose(v, np.array([[1, 1], [1, -1]]) / np.sqrt(2))


def test_rank_deficient_svd_has_zero_singular_values_and_left_vectors(spark):
    df = points_of(spark, np.outer([1, 2], [1, 2, 3]))
    result = components.svd(df)
    assert_allclose(result.values, [np.sqrt(70), 0, 0])
    assert_allclose(result.right.T @ result.right, np.eye(3), atol=1e-12)
    assert_array_equal(collect_vectors(result.left_vectors(df))[:, 1:], 0)
    assert_allclose(
        collect_vectors(decomposition.low_rank_approximation(df, result, 9)),
        collect_vectors(df),
    )


def test_covariance_is_numerically_stable_with_large_offset(spark):
    vectors = np.random.default_rng(2).integers(-9, 9, (500, 3)) * 1.0
    first, second = (
        Summary.of(points_of(spark, half + 1e8)) for half in np.split(vectors, 2)
    )
    assert first.merge(second).count == 500
    assert_allclose(
        first.merge(second).covariance(), np.cov(vectors.T, bias=True), atol=1e-6
    )


def test_published_projections_can_be_reloaded_and_applied(spark, tmp_path):
    df = points_of(spark, SQUARE)
    version = publish_projection(df, components.pca(df, 2), f"{tmp_path}/pca")
    restored = Projection.from_table(version.read("projection"))
    assert_allclose(
        collect_vectors(restored.apply(df)), collect_vectors(version.read("projected"))
    )

    version = compress_vectors(df, f"{tmp_path}/compressed")
    reconstructed = (
        collect_vectors(version.read("coordinates"))
        @ Projection.from_table(version.read("basis")).matrix.T
    )
    assert_allclose(
        np.linalg.norm(reconstructed - SQUARE, axis=1),
        to_sorted_pandas(version.read("errors"))["error"],
    )


def test_matrix_entries_and_rows_round_trip(spark):
    entries_df = matrices.matrix_entries(points_of(spark, SQUARE))
    assert_array_equal(collect_vectors(matrices.matrix_rows(entries_df, 5)), SQUARE)


@pytest.mark.parametrize("dim", [0, 1, 13, 200])
def test_dot_product_supports_any_dimension(spark, dim):
    product_df = points_of(spark, [np.arange(dim)]).select(dot("vec", "vec", dim))
    assert product_df.first() == (np.arange(dim) @ np.arange(dim),)


@pytest.mark.parametrize("sign", [1, -1])
def test_computes_all_eigenpairs_of_small_matrix(spark, sign):
    pairs = spectral.leading_eigenpairs([symmetric(spark, sign * SQUARE)], 9)
    assert_allclose(
        sign * pairs.values,
        [12.652982, 9.122303, 5.893697, 3.737778, -1.406761],
        atol=1e-6,
    )
    assert_allclose(
        collect_vectors(pairs.vectors.df), leading_eigenpairs(SQUARE, 5)[1], atol=1e-9
    )
    assert pairs.converged.all()


@pytest.mark.parametrize(
    "spectrum",
    [
        [5, 5, 5, -2, 1],
        [1e7, -30, 20, 10, *np.linspace(-1, 1, 100)],
        [3],
        np.linspace(0.5, 1, 160) ** 9,
    ],
    ids=["repeated", "one dwarfs the rest", "rank one", "slow enough to restart"],
)
def test_leading_eigenpairs_handles_edge_case_spectra(spark, spectrum):
    basis = np.linalg.qr(np.random.default_rng(6).normal(size=(160, len(spectrum))))[0]
    matrix = basis * spectrum @ basis.T
    pairs = spectral.leading_eigenpairs([symmetric(spark, matrix)], 3, tolerance=1e-8)
    vectors = collect_vectors(pairs.vectors.df)
    assert_allclose(pairs.values, leading_eigenpairs(matrix, 3)[0], atol=1e-7)
    assert_allclose(vectors.T @ vectors, np.eye(3), atol=1e-9)
    assert_allclose(matrix @ vectors, vectors * pairs.values, atol=1e-6)


def test_power_iteration_reports_non_convergence_at_max_iterations(spark):
    pairs = spectral.power_iteration(
        symmetric(spark, np.diag(np.linspace(1, 2, 200))), max_iterations=2
    )
    assert collect_sorted_rows(pairs.report(), "converged", "iterations") == [
        (False, 2)
    ]


def test_truncated_svd_caps_components_at_matrix_rank(spark):
    rng = np.random.default_rng(8)
    matrix = rng.normal(size=(20, 2)) @ rng.normal(size=(2, 30))
    cells_df = create_cells_df(spark, matrix, matrix != 0)
    result = spectral.truncated_svd(SparseMatrix.of(cells_df, "i", "j", "weight"), 5)
    assert_allclose(result.values, np.linalg.svd(matrix, compute_uv=False)[:2])
    reconstructed = to_sorted_pandas(result.cells(cells_df, "i", "j", "rebuilt"))
    assert_allclose(reconstructed["rebuilt"], reconstructed["weight"], atol=1e-9)
