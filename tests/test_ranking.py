"""Tests for the BPR ranking model: a hand-computed gradient step, sampling and training on synthetic preferences."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from numpy.testing import assert_allclose
from tastegrid.operators import factors
from tastegrid.operators.factors import FactorModel
from tastegrid.operators.feedback import PAIR_COLUMNS
from tastegrid.plans.staging import create_small_table
from tastegrid.sources.tables import SCHEMAS
from tests.support import to_sorted_pandas, collect_sorted_rows, collect_vectors


def create_interactions_df(spark, interactions):
    return create_small_table(spark, np.argwhere(interactions).tolist(), PAIR_COLUMNS)


def create_factor_dfs(spark, users, items):
    return create_small_table(
        spark, users, SCHEMAS["user_factors"]
    ), create_small_table(spark, items, SCHEMAS["item_factors"])


def compute_scores(model):
    return (
        collect_vectors(model.users.df) @ collect_vectors(model.items.df).T
        + to_sorted_pandas(model.items.df)["bias"].to_numpy()
    )


@pytest.fixture(scope="module")
def tiny_model(spark):
    return FactorModel.from_tables(
        *create_factor_dfs(spark, [(0, [1, 0])], [(0, [0.5, 0], 0), (1, [0, 0.5], 0)]),
        2
    )


@pytest.fixture(scope="module")
def one_triplet(spark):
    return create_small_table(spark, [(1, 0, 0, 1)], SCHEMAS["preference_triplets"])


def assert_gradient_step_applied(model):
    assert_allclose(collect_vectors(model.users.df), [(1.017877, -0.018877)], atol=1e-6)
    assert_allclose(
        collect_vectors(model.items.df), [(0.537254, 0), (-0.037754, 0.4995)], atol=1e-6
    )
    assert_allclose(
        to_sorted_pandas(model.items.df)["bias"], [0.037754, -0.037754], atol=1e-6
    )


def test_bpr_loss_and_gradient_step_match_known_values(tiny_model, one_triplet):
    assert collect_sorted_rows(factors.bpr_loss(one_triplet, tiny_model)) == [
        (1, 0, pytest.approx(0.489077, abs=1e-6))
    ]
    assert_gradient_step_applied(factors.bpr_step(one_triplet, tiny_model, rate=0.1))


@pytest.mark.parametrize("bias, probability", [(1e5, 1.0), (-1e5, 0.0)])
def test_large_margins_do_not_overflow(spark, one_triplet, bias, probability):
    model = FactorModel.from_tables(
        *create_factor_dfs(spark, [(0, [0])], [(0, [0], bias), (1, [0], 0)]), 1
    )
    margins_df = factors.bpr_margins(one_triplet, model)
    assert collect_sorted_rows(margins_df, "margin", "probability", "weight") == [
        (bias, probability, 1 - probability)
    ]


def test_invalid_model_rows_are_reported_with_reason(spark):
    users = [(1, None), (2, [1]), (3, [1, None]), (4, [1, 2])]
    items = [(1, [np.inf, 0], 0), (2, [1, 2], None), (3, [1, 2], 0)]
    assert collect_sorted_rows(
        factors.find_invalid_model_rows(*create_factor_dfs(spark, users, items), 2)
    ) == [
        ("item", 1, "bad_value"),
        ("item", 2, "bad_bias"),
        ("user", 1, "no_vector"),
        ("user", 2, "bad_length"),
        ("user", 3, "bad_value"),
    ]


def assert_uniform(user_idx, item_idx, candidates):
    counts = np.zeros(candidates.shape)
    np.add.at(counts, (user_idx, item_idx), 1)
    expected = (
        len(user_idx)
        / candidates.any(axis=1).sum()
        * candidates
        / np.maximum(candidates.sum(axis=1, keepdims=True), 1)
    )
    assert (abs(counts - expected) <= 5 * np.sqrt(expected)).all()


@pytest.fixture
def uneven():
    """Return an interaction matrix whose users have one, a few, most, all but one, or all of the items."""
    interactions = (
        np.random.default_rng(1).random((6, 100))
        < np.array([0, 0, 0.1, 0.8, 1, 1])[:, None]
    )
    interactions[0, 0], interactions[1, 99], interactions[4, 40] = True, True, False
    return interactions


@pytest.fixture
def planted():
    """Return (train, full) interactions for four user groups with disjoint item sets; train holds out 20%."""
    user_idx, item_idx = np.indices((200, 100))
    interactions = user_idx % 4 == item_idx % 4
    return interactions & ((user_idx + item_idx) % 5 != 0), interactions
