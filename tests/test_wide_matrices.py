"""Tests for matrices too wide for a covariance matrix, and iteration on vectors too large to broadcast."""

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose

from tastegrid.functions.arrays import from_matrix
from tastegrid.jobs.matrices import reduce_matrix
from tastegrid.operators import components
from tastegrid.operators.components import (
    PrincipalComponents,
    compute_principal_components,
)
from tastegrid.operators.sparse import SparseMatrix
from tastegrid.plans.staging import checkpoint, create_small_table
from tests.brute_force import normalize_signs
from tests.support import to_sorted_pandas, points_of, collect_vectors


def cells_of(spark, matrix, extra_rows=()):
    cells = [(i, 2**50 * j - 7, matrix[i, j] / 2) for i, j in np.argwhere(matrix)]
    return create_small_table(
        spark, [*cells, *cells, *extra_rows], "id long, dim long, value double"
    )


def truncated_svd(matrix, k):
    _, values, right = np.linalg.svd(matrix, full_matrices=False)
    return values[:k], normalize_signs(right[:k].T)


def test_pca_and_svd_on_wide_rows_avoid_covariance_matrix(spark, monkeypatch):
    rng = np.random.default_rng(0)
    matrix = (
        rng.normal(size=(60, 12)) * 0.7 ** np.arange(12) @ rng.normal(size=(12, 20_000))
    )
    matrix += 3 + 0.05 * rng.normal(size=matrix.shape)
    df = checkpoint(
        spark.createDataFrame(
            pa.table({"id": range(60), "vec": from_matrix(matrix)})
        ).repartition(2)
    )
    monkeypatch.delattr(components, "Summary")

    centered = matrix - matrix.mean(axis=0)
    assert_allclose(
        collect_vectors(components.pca(df, 5).apply(df)),
        centered @ truncated_svd(centered, 5)[1],
        atol=1e-3,
    )
    result, (values, right) = components.svd(df, 5), truncated_svd(matrix, 5)
    assert_allclose(result.right, right, atol=1e-6)
    assert_allclose(result.energy(), np.cumsum(values**2) / np.sum(matrix**2))


@pytest.mark.parametrize(
    "form", ["cells", "narrow rows", "wide rows", "rows beyond the broadcast limit"]
)
def test_reduction_and_projection_are_consistent_across_input_formats(
    request, tmp_path, monkeypatch, form
):
    spark = request.getfixturevalue("tight_spark" if "beyond" in form else "spark")
    monkeypatch.setattr(
        components, "WIDEST_IN_ONE_PASS", 14 if form == "narrow rows" else 13
    )
    rng = np.random.default_rng(1)
    matrix = rng.integers(1, 6, (40, 14)) * (rng.random((40, 14)) < 0.5) * 1.0
    invalid_rows = [(None, -7, 1.0), (0, None, 1.0), (0, -7, None), (0, -7, np.inf)]
    df = (
        cells_of(spark, matrix, invalid_rows)
        if form == "cells"
        else points_of(spark, matrix)
    )
    version = reduce_matrix(df, 3, str(tmp_path))

    means = matrix.mean(axis=0)
    values, right = truncated_svd(matrix - means, 3)
    spectrum = to_sorted_pandas(version.read("spectrum"))
    assert_allclose(spectrum["singular_value"], values)
    assert_allclose(
        spectrum["energy"], np.cumsum(values**2) / np.sum((matrix - means) ** 2)
    )
    assert_allclose(
        collect_vectors(version.read("reduced")), (matrix - means) @ right, atol=1e-6
    )
    new_df = (
        cells_of(spark, np.eye(15))
        if form == "cells"
        else points_of(spark, np.eye(15, 14))
    )
    assert_allclose(
        collect_vectors(PrincipalComponents.load(version).project(new_df)),
        (np.eye(15, 14) - means) @ right,
        atol=1e-6,
    )


@pytest.mark.parametrize("as_table", [cells_of, points_of])
@pytest.mark.parametrize("rank", [0, 2])
def test_principal_components_are_capped_at_matrix_rank(spark, as_table, rank):
    rng = np.random.default_rng(2)
    matrix = 0.1 * np.arange(1, 31) + rng.normal(size=(11, rank)) @ rng.normal(
        size=(rank, 30)
    )
    result = compute_principal_components(as_table(spark, matrix), 5)
    assert_allclose(result.values, truncated_svd(matrix - matrix.mean(axis=0), rank)[0])
    assert collect_vectors(result.project(as_table(spark, matrix))).shape == (11, rank)


def test_bucketed_join_shuffles_only_vectors_above_broadcast_threshold(tight_spark):
    dense = (np.random.default_rng(3).random((90, 90)) < 0.02) + np.eye(90)
    dense[:, 0] = 2
    cells = [(i, j, dense[i, j]) for i, j in np.argwhere(dense)]
    matrix = SparseMatrix.of(
        create_small_table(tight_spark, cells, "i long, j long, value double"),
        "i",
        "j",
        "value",
    )
    vectors_df = points_of(tight_spark, np.eye(90, 2)).toDF("idx", "vec")
    input_file_sets = set()
    for _ in range(2):
        product_df = matrix.times(vectors_df, 2)
        input_file_sets.add(frozenset(product_df.inputFiles()))
        product_df.collect()
        # The physical plan lists the join's left subtree, down to its file scan, directly below the join node.
        plan = product_df._jdf.queryExecution().executedPlan().toString()
        nodes_above_scan, scan = plan.partition("ShuffledHashJoin")[2].split(
            "FileScan", 1
        )
        assert (
            "Exchange" not in nodes_above_scan
            and "Bucketed: true" in scan.splitlines()[0]
        )
        vectors_df = checkpoint(product_df)
    assert len(input_file_sets) == 1 and not tight_spark.catalog.listTables()
    assert_allclose(collect_vectors(vectors_df), (dense @ dense)[:, :2])
