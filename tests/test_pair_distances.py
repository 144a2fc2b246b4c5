"""Tests that matrix-product distances are as precise as direct subtraction, which is only needed for nearby rows."""

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose

from tastegrid.functions import arrays
from tests.brute_force import distance_correlation
from tests.support import pairwise_distances

GAUSSIAN_POINTS = np.random.default_rng(5).normal(size=(600, 4))
MATRICES = {
    "spread": GAUSSIAN_POINTS,
    "far from the origin": GAUSSIAN_POINTS + 1e12,
    "tight clusters": GAUSSIAN_POINTS + 1e9 * (np.arange(600)[:, None] % 3),
    "an outlier": np.vstack([GAUSSIAN_POINTS, np.full(4, 1e100)]),
    "copies": GAUSSIAN_POINTS[np.arange(600) % 7],
    "tiny": GAUSSIAN_POINTS * 1e-120,
    "one row": GAUSSIAN_POINTS[:1],
}
DROP_DIM_PROJECTIONS = [np.delete(np.eye(4), dim, axis=1) for dim in range(4)]


@pytest.mark.parametrize("matrix", MATRICES.values(), ids=MATRICES)
def test_pairwise_distances_preserve_precision(matrix):
    expected = pairwise_distances(matrix, matrix)
    within_block = np.concatenate(
        list(arrays.iter_pairwise_distances(matrix, matrix, True))
    )
    assert_allclose(
        np.sort(within_block),
        np.sort(expected[np.triu_indices(len(matrix), 1)]),
        rtol=1e-11,
    )
    cross_block = np.concatenate(
        list(arrays.iter_pairwise_distances(matrix, matrix[::2], False))
    )
    assert_allclose(cross_block, expected[:, ::2].ravel(), rtol=1e-11)
