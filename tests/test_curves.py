"""Tests for widening the curve-based nearest-neighbor search when initial recall is too low."""

import numpy as np

from tastegrid.operators import nearest
from tests.support import to_sorted_pandas, points_of


def test_wider_search_windows_reuse_sorted_points(spark, monkeypatch):
    vectors = np.random.default_rng(1).normal(size=(1500, 6))
    original_sort = nearest._along_curves
    sort_calls = []
    monkeypatch.setattr(nearest, "FIRST_STRETCH", 32)
    monkeypatch.setattr(
        nearest,
        "_along_curves",
        lambda *args: sort_calls.append(args) or original_sort(*args),
    )
    actual = to_sorted_pandas(
        nearest.approximate_nearest_points(points_of(spark, vectors), 3), "id", "rank"
    )
    third_nearest = np.sort(np.linalg.norm(vectors[:, None] - vectors, axis=2))[:, [3]]
    assert (
        np.mean(actual["distance"].to_numpy().reshape(1500, 3) <= third_nearest + 1e-9)
        > 0.92
    )
    assert len(sort_calls) == 1
