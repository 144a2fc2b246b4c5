"""Tests for centers, diameters and nearest neighbors against hand-computed and brute-force results."""

from pathlib import Path

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from numpy.testing import assert_allclose, assert_array_equal

from tastegrid.functions.arrays import distances
from tastegrid.functions.balls import find_farthest_pair
from tastegrid.functions.center_index import CenterIndex
from tastegrid.functions.vectors import euclidean_distance
from tastegrid.jobs.clustering import cluster_points_file, evaluate_grouping
from tastegrid.operators.ball_tree import Frontier
from tastegrid.operators.centers import (
    Centers,
    approximate_centers,
    assign_clusters,
    farthest_first_centers,
)
from tastegrid.operators.diameters import average_diameter, cluster_diameters
from tastegrid.operators.nearest import approximate_nearest_points
from tastegrid.plans.limits import BLOCK_VECTORS
from tastegrid.plans.staging import create_small_table
from tests.brute_force import farthest_first
from tests.support import (
    pairwise_distances,
    to_sorted_pandas,
    points_of,
    collect_sorted_rows,
)

POINTS = [(0, 0), (10, 0), (0, 10), (5, 0), (1, 0), (10, 0)]


def make_point_cloud(shape: str, n: int = 900) -> np.ndarray:
    rng = np.random.default_rng(5)
    points = rng.normal(size=(n, 6))
    if shape == "sphere":
        points /= np.linalg.norm(points, axis=1, keepdims=True)
    elif shape == "lattice":
        points = rng.integers(0, 3, (n, 6)) * 1.0
    elif shape == "far from the origin":
        points += 1e7
    elif shape == "a third are copies":
        points[::3] = 2.0
    return points


SHAPES = ["blob", "sphere", "lattice", "far from the origin", "a third are copies"]


@pytest.mark.parametrize(
    "k, ids, average",
    [
        (1, [0], 14.142136),
        (2, [0, 1], 5.590170),
        (3, [0, 1, 2], 1.666667),
        (9, [0, 1, 2, 3, 4, 0], 0.0),
    ],
)
def test_centers_and_average_diameter_match_known_values(spark, k, ids, average):
    points_df = points_of(spark, POINTS)
    centers = farthest_first_centers(points_df, k)
    assert centers.ids.tolist() == ids
    assert average_diameter(points_df, centers).first() == (
        len(ids),
        pytest.approx(average, abs=1e-6),
    )


def test_average_diameter_includes_empty_clusters(spark):
    points_df = points_of(spark, POINTS)
    duplicated_centers = farthest_first_centers(points_df, 2)[np.array([0, 0, 1])]
    assert average_diameter(points_df, duplicated_centers).first() == (
        3,
        pytest.approx(3.726780, abs=1e-6),
    )


def test_clustering_job_writes_report_and_rejects_k_below_one(spark, tmp_path):
    (tmp_path / "points").write_text("".join(f"{x} {y}\n" for x, y in POINTS))
    version = cluster_points_file(spark, f"{tmp_path}/points", 2, f"{tmp_path}/out")
    report = Path(version.path("report.txt")).read_text()
    assert (
        report
        == "k=2\nInitial centroids: [(0.0, 0.0), (10.0, 0.0)]\nAverage diameter: 5.590170\n"
    )
    with pytest.raises(ValueError, match="at least 1"):
        cluster_points_file(spark, f"{tmp_path}/points", 0, f"{tmp_path}/out")


def test_euclidean_distance_rejects_mismatched_lengths(spark):
    pairs_df = create_small_table(
        spark, [([0, 0], [3, 4]), ([0], [3, 4])], "a array<double>, b array<double>"
    )
    assert pairs_df.where("size(a) = 2").select(
        euclidean_distance("a", "b")
    ).first() == (5.0,)
    with pytest.raises(Exception, match="differ in length"):
        pairs_df.select(euclidean_distance("a", "b")).collect()


@pytest.mark.parametrize("shape", SHAPES)
def test_centers_and_diameters_match_brute_force(spark, shape):
    vectors = make_point_cloud(shape)
    points_df = points_of(spark, vectors)
    centers = farthest_first_centers(points_df, 12)
    assert centers.ids.tolist() == farthest_first(vectors, 12)

    labels = pairwise_distances(centers.vectors[:3], vectors).argmin(axis=0)
    expected = [
        pairwise_distances(vectors[labels == n], vectors[labels == n]).max()
        for n in range(3)
    ]
    assert_allclose(
        to_sorted_pandas(cluster_diameters(points_df, centers[:3]))["diameter"],
        expected,
        rtol=1e-12,
    )


COORDINATES = st.sampled_from([-1.0, 0.0, 0.7, 1.1, 2.8, 7.3])
SCATTERED_POINTS = st.lists(st.tuples(COORDINATES, COORDINATES), min_size=1, max_size=7)
COLLINEAR_POINTS = st.lists(
    COORDINATES.map(lambda x: (x, 0.3 * x + 4.1)), min_size=2, max_size=5
)


@pytest.mark.parametrize("accuracy", [1.0, 0.95])
@settings(max_examples=10, deadline=None, derandomize=True)
@given(vectors=SCATTERED_POINTS | COLLINEAR_POINTS)
@example(vectors=[(0.7, 4.1), (2.8, 7.3), (2.8, 7.3)])
@example(vectors=[(-1.0, 0.0), (1.0, 0.0), (0.0, 1.1)])
def test_diameters_of_small_sets_with_duplicate_and_collinear_points(
    spark, accuracy, vectors
):
    points_df = points_of(spark, vectors, 1)
    expected = pairwise_distances(np.array(vectors), np.array(vectors)).max()
    (result,) = cluster_diameters(
        points_df, farthest_first_centers(points_df, 1), accuracy
    ).collect()
    assert result.n_points == len(vectors)
    assert accuracy * expected - 1e-12 <= result.diameter <= expected + 1e-12


@pytest.mark.parametrize("shape", SHAPES)
def test_local_ball_pruning_preserves_farthest_pair(shape):
    points = make_point_cloud(shape, 1500) - make_point_cloud(shape, 1500).mean(axis=0)
    for a, b in (
        (points, points),
        (points[:1000], points[1000:]),
        (points[:1], points),
    ):
        row, column = find_farthest_pair(a, b)
        assert np.linalg.norm(a[row] - b[column]) == pytest.approx(
            distances(a, b).max(), rel=1e-13
        )


@pytest.mark.parametrize("dim, most_visited", [(2, 0.03), (3, 0.1)])
def test_ball_tree_prunes_most_leaf_pairs_on_sphere(spark, dim, most_visited):
    session = spark.newSession()
    sphere = np.random.default_rng(dim).normal(size=(6000, dim))
    session.conf.set(BLOCK_VECTORS, "80")
    sphere = 50 + sphere / np.linalg.norm(sphere, axis=1, keepdims=True)
    frontier = Frontier.of(
        points_of(session, sphere).selectExpr("7L AS group", "*"), dim
    )
    leaves = to_sorted_pandas(frontier.points.groupBy("path").count())
    assert len(leaves) > 64 and leaves["count"].max() <= 40
    assert frontier.pairs.count() < most_visited * len(leaves) ** 2 / 2

    ((_, diameter, a, b),) = frontier.farthest_pairs().collect()
    assert_allclose(
        [diameter, np.linalg.norm(sphere[a] - sphere[b])],
        distances(sphere, sphere).max(),
        rtol=1e-13,
    )


def test_diameters_are_exact_for_any_group_size_and_count(either_spark, tmp_path):
    vectors = np.vstack(
        [make_point_cloud(shape, 120) for shape in SHAPES]
        + [make_point_cloud("blob", 600)]
    )
    names = np.array(
        [*np.repeat(SHAPES, 120), *(f"small {int(n**0.8)}" for n in range(600))]
    )
    invalid_rows = [
        ("blob", None),
        ("blob", [9e9] * 5),
        ("no points", [np.nan] * 6),
        (None, [9e9] * 6),
    ]
    df = create_small_table(
        either_spark,
        [*zip(names, vectors), *invalid_rows],
        "group string, coordinates array<double>",
    )
    actual = collect_sorted_rows(
        evaluate_grouping(df, "group", str(tmp_path), vec_column="coordinates").read(
            "diameters"
        )
    )

    expected = {"no points": (0, 0.0)}
    expected |= {
        name: (np.sum(names == name), distances(*[vectors[names == name]] * 2).max())
        for name in set(names)
    }
    average = np.mean([diameter for _, diameter in expected.values()])
    assert [row[0] for row in actual] == sorted(expected)
    assert_allclose(
        [row[1:] for row in actual],
        [(*expected[name], average) for name in sorted(expected)],
        1e-12,
    )


@pytest.mark.parametrize("shape", SHAPES)
def test_center_index_matches_brute_force_including_ties(shape):
    centers, points = np.split(make_point_cloud(shape, 4000), [1500])
    points = np.vstack([points, centers, (centers[1:] + centers[:-1]) / 2])
    dist_matrix = distances(centers, points)
    assert_array_equal(
        CenterIndex(centers).nearest(points),
        (dist_matrix.argmin(axis=0), dist_matrix.min(axis=0)),
    )


def test_center_index_skips_most_distance_computations(spark):
    rng = np.random.default_rng(0)
    blobs = np.tile(rng.normal(0, 4, (40, 16)), (300, 1))
    centers, points = np.split(blobs + rng.normal(size=blobs.shape), [10_000])
    index = CenterIndex(centers)
    dist_matrix = distances(centers, points)
    index.nearest(points)
    assert index.measured < 0.05 * dist_matrix.size

    actual = to_sorted_pandas(
        assign_clusters(
            points_of(spark, points),
            Centers(np.arange(10_000), centers, np.zeros(10_000)),
        )
    )
    assert_array_equal(
        [actual["cluster_id"], actual["distance"]],
        (dist_matrix.argmin(axis=0), dist_matrix.min(axis=0)),
    )


def test_approximate_centers_satisfy_slack_bound(spark):
    vectors = make_point_cloud("sphere", 3000)
    centers = approximate_centers(points_of(spark, vectors), 20, slack=0.03).vectors
    min_center_distance = np.sort(pairwise_distances(centers, centers))[:, 1].min()
    assert (
        pairwise_distances(centers, vectors).min(axis=0).max()
        <= 1.03 * min_center_distance
    )


@pytest.mark.parametrize(
    "shape", ["lattice", "far from the origin", "a third are copies"]
)
def test_approximate_nearest_points_returns_valid_neighbors_with_high_recall(
    spark, shape
):
    vectors = make_point_cloud(shape, 5000)
    actual = to_sorted_pandas(
        approximate_nearest_points(points_of(spark, vectors), 3), "id", "rank"
    )
    assert (actual["id"] != actual["neighbor_id"]).all() and not actual.duplicated(
        ["id", "neighbor_id"]
    ).any()
    assert_allclose(
        actual["distance"],
        np.linalg.norm(vectors[actual["id"]] - vectors[actual["neighbor_id"]], axis=1),
    )
    third_nearest = np.sort(pairwise_distances(vectors[:1000], vectors))[:, [3]]
    assert (
        np.mean(
            actual["distance"].to_numpy().reshape(5000, 3)[:1000]
            <= third_nearest + 1e-9
        )
        > 0.92
    )
