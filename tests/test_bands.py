"""Tests for matrix products and eigenpairs when the vectors are too large to broadcast."""

import numpy as np
from numpy.testing import assert_allclose

from tastegrid.operators import components, sparse, spectral
from tastegrid.operators.sparse import SparseMatrix
from tastegrid.plans.limits import BROADCAST_BYTES, TASK_ROWS
from tastegrid.plans.staging import checkpoint, create_small_table
from tastegrid.queries import inputs
from tastegrid.queries.sparse import cooccurrence_eigenvector
from tests.resources import session_with_limits, measure_shuffle_bytes
from tests.support import to_sorted_pandas, points_of, collect_vectors

RNG = np.random.default_rng(2)
DENSE = RNG.normal(size=(300, 400)) * (RNG.random((300, 400)) < 0.1)
DENSE[0] = 1


def banded_session(spark, task_rows=5000):
    return session_with_limits(
        spark,
        {
            BROADCAST_BYTES: 8000,
            TASK_ROWS: task_rows,
            "spark.sql.shuffle.partitions": 16,
        },
    )


def to_sparse_matrix(spark, dense):
    entries = [(i, j, dense[i, j]) for i, j in np.argwhere(dense)]
    return SparseMatrix.of(
        create_small_table(spark, entries, "i long, j long, value double"),
        "i",
        "j",
        "value",
    )


def test_product_shuffles_one_sum_per_row(spark):
    session = banded_session(spark)
    vectors = np.sin(np.arange(3200)).reshape(400, 8)
    matrix = to_sparse_matrix(session, DENSE)
    block_df = checkpoint(points_of(session, vectors).toDF("idx", "vec"))
    matrix.times(block_df, 8)
    product_df, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: checkpoint(matrix.times(block_df, 8))
    )
    assert_allclose(collect_vectors(product_df), DENSE @ vectors, atol=1e-12)
    assert shuffle_bytes < 300 * 150


def test_skewed_product_follows_join_semantics_for_missing_duplicate_and_null_indices(
    spark,
):
    session = banded_session(spark, task_rows=350)
    rows = [
        (3, [1.0]),
        (3, [2.0]),
        (None, [5.0]),
        (4, [None]),
        *((j, [1.0]) for j in range(9, 500)),
    ]
    product_df = to_sparse_matrix(session, DENSE).times(
        create_small_table(session, rows, "idx long, vec array<double>"), 1
    )
    assert_allclose(
        collect_vectors(product_df)[:, 0],
        3 * DENSE[:, 3] + DENSE[:, 9:].sum(axis=1),
        atol=1e-12,
    )


def test_tall_basis_stores_only_new_vectors_per_iteration(spark, monkeypatch):
    original_in_buckets = spectral.in_buckets
    widths = []

    def in_buckets_spy(*args):
        stored_df = original_in_buckets(*args)
        widths.append(len(stored_df.first()["vec"]))
        return stored_df

    monkeypatch.setattr(spectral, "BASIS_ROWS", 100)
    monkeypatch.setattr(spectral, "BLOCKS_BEFORE_RESTART", 4)
    monkeypatch.setattr(spectral, "in_buckets", in_buckets_spy)
    dense = DENSE / np.sqrt(np.arange(1, 301))[:, None]
    actual, (_, singular_values, right_vectors) = spectral.truncated_svd(
        to_sparse_matrix(spark, dense), 5
    ), np.linalg.svd(dense)
    assert_allclose(actual.values, singular_values[:5])
    assert_allclose(
        np.abs(right_vectors[:5] @ collect_vectors(actual.right.df)),
        np.eye(5),
        atol=1e-4,
    )
    assert widths[:9] == [8] * 8 + [24]


def test_centered_pca_avoids_join_by_column(spark, monkeypatch):
    monkeypatch.delattr(SparseMatrix, "_by_column")
    dense = DENSE / np.arange(1, 301)[:, None]
    actual = components.compute_principal_components(
        to_sparse_matrix(banded_session(spark), dense).entries.toDF(
            "id", "dim", "value"
        ),
        2,
    )
    assert_allclose(actual.values, np.linalg.svd(dense - dense.mean(axis=0))[1][:2])


def test_tall_basis_shuffles_one_vector_block_per_iteration(spark, monkeypatch):
    monkeypatch.setattr(spectral, "BASIS_ROWS", 100)
    matrix = to_sparse_matrix(banded_session(spark), DENSE)
    factors = [matrix.transposed, matrix]
    assert all(factor._by_row.partitions for factor in factors)
    # Spark may clean up shuffle files from earlier iterations, so also check the number of shuffles.
    first_shuffle_id = spark._jsc.sc().newShuffleId() + 1
    result, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: spectral.leading_eigenpairs(factors, 5, max_iterations=3)
    )
    assert result.iterations == 3
    assert shuffle_bytes < (1 + 3) * 400 * 130
    assert spark._jsc.sc().newShuffleId() - first_shuffle_id <= 1 + 3


def test_centered_product_needs_no_extra_shuffle(spark):
    session = banded_session(spark)
    vectors = np.sin(np.arange(3200)).reshape(400, 8)
    centered = DENSE - DENSE.mean(axis=0)
    entries_df = to_sparse_matrix(session, DENSE).entries.selectExpr(
        f"{2**63 - 1}L - i AS id", "j AS dim", "value"
    )
    scatter = components._SparseScatter.of(entries_df, centered=True)
    block_df = checkpoint(points_of(session, vectors).toDF("idx", "vec"))
    scatter.times(block_df, 8)
    product_df, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: checkpoint(scatter.times(block_df, 8))
    )
    assert_allclose(
        collect_vectors(product_df), centered.T @ centered @ vectors, atol=1e-10
    )
    assert shuffle_bytes < 400 * 150


def test_cooccurrence_counts_skewed_row_once_and_ignores_null_row_index(spark):
    session = banded_session(spark, task_rows=350)
    interactions = (DENSE[:40] != 0).astype(float)
    entries_df = create_small_table(
        session, [*np.argwhere(interactions).tolist(), (None, 7)], "i long, j long"
    )
    matrix = SparseMatrix.of(entries_df, "i", "j", "1")
    vectors = np.sin(np.arange(3200)).reshape(400, 8)
    product_df = spectral.multiply_chain(
        [matrix.transposed, matrix], points_of(session, vectors).toDF("idx", "vec"), 8
    )
    assert_allclose(
        collect_vectors(product_df), interactions.T @ interactions @ vectors, atol=1e-10
    )


def test_large_catalog_centrality_transfers_one_value_per_item_per_iteration(
    spark, monkeypatch
):
    interactions = (DENSE != 0).astype(float)
    original_band_products = sparse.band_products
    widths = []
    positives_df = create_small_table(
        spark, np.argwhere(interactions).tolist(), "user_id long, item_id long"
    )
    monkeypatch.setattr(inputs, "positives", lambda *_: positives_df)
    monkeypatch.setattr(spectral, "BASIS_ROWS", 100)
    monkeypatch.setattr(sparse, "VECTOR_ROWS", 100)
    monkeypatch.setattr(
        sparse,
        "band_products",
        lambda *args: widths.append(args[2]) or original_band_products(*args),
    )
    actual = to_sorted_pandas(cooccurrence_eigenvector(spark, ""), "item_id")
    eigenvalues, eigenvectors = np.linalg.eigh(interactions.T @ interactions)
    assert_allclose(actual["eigenvalue"], eigenvalues[-1])
    assert np.linalg.norm(actual["centrality"] - np.abs(eigenvectors[:, -1])) < 1e-5
    assert set(widths) == {1}
