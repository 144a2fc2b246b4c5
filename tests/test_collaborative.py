"""Tests for collaborative filtering on a small rating log with hand-computed results."""

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal
from tastegrid.operators import feedback
from tastegrid.plans.staging import create_small_table
from tests.support import to_sorted_pandas, collect_sorted_rows

RATINGS = [
    *[
        (1, 1, 5),
        (1, 3, 4),
        (1, 4, 1),
        (1, 4, 3),
        (1, 4, 0),
        (9, 2, 2),
        (9, 5, 4),
        (2, 1, 4),
    ],
    *[
        (2, 2, 5),
        (2, 4, 3),
        (3, 1, 1),
        (3, 2, 3),
        (3, 4, 5),
        (4, 2, 4),
        (4, 3, 4),
        (5, 2, 0),
    ],
]
TARGETS, POOL = "item_id <= 2", "item_id > 2"


@pytest.fixture(scope="module")
def log(spark):
    return create_small_table(
        spark,
        [(seq, *rating) for seq, rating in enumerate(RATINGS)],
        feedback.LOG_COLUMNS,
    )


@pytest.fixture(scope="module")
def utility(log):
    return feedback.utility_matrix(log)


def test_utility_matrix_keeps_latest_valid_rating(utility):
    assert collect_sorted_rows(
        utility.df.where("user_id = 1 AND item_id = 4"), "rating", "centered"
    ) == [(3, -1)]
    assert dict(collect_sorted_rows(utility.df, "user_id", "user_mean")) == {
        1: 4,
        2: 4,
        3: 3,
        4: 4,
        9: 3,
    }


def test_mean_centering_constant_ratings_gives_exactly_zero(spark):
    log_df = create_small_table(
        spark, [(item, 1, item, 0.1) for item in range(3)], feedback.LOG_COLUMNS
    )
    assert (
        collect_sorted_rows(feedback.utility_matrix(log_df).df, "centered")
        == [(0.0,)] * 3
    )


def test_popularity_includes_zero_ratings(log):
    scores = feedback.popularity_scores(
        feedback.item_user_counts(feedback.implicit_positives(log))
    )
    assert_allclose(
        to_sorted_pandas(scores.df)["score"],
        [0.630930, 1, 0.369070, 0.630930, 0],
        atol=1e-6,
    )
