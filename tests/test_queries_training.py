"""Tests for the output distributions and ranking quality of the sampling and training queries."""

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal
from tastegrid.operators.feedback import item_user_counts, split_positives
from tastegrid.queries import inputs, ranking
from tastegrid.queries.files_sql import READ_INTERACTIONS, READ_SCORE_REQUESTS
from tastegrid.queries.inputs_sql import CUTOFF, IDS_NOT_NULL, POSITIVES
from tests.brute_force import to_dense_matrix, mean_auc
from tests.support import to_sorted_pandas


def build_interaction_matrix(tables):
    users, items, matrix = to_dense_matrix(
        tables.frame(f"WITH {POSITIVES} SELECT *, 1 FROM positives")
    )
    return users, items, matrix > 0


def assert_beats_popularity(model, tables):
    users, items, interactions = build_interaction_matrix(tables)
    p = model.loc["user"].loc[users]
    q = model.loc["item"].loc[items]
    auc = mean_auc(
        np.stack(p["vec"]) @ np.stack(q["vec"]).T + q["bias"].to_numpy(), interactions
    )
    assert auc > max(0.8, mean_auc(interactions.sum(axis=0), interactions) + 0.03)
    assert (
        model.loc["user"]["bias"].isna().all()
        and np.isfinite(np.stack(model["vec"])).all()
    )


def test_init_factors_are_distinct_and_normally_distributed(spark, sample):
    users, items, _ = build_interaction_matrix(sample)
    model = to_sorted_pandas(ranking.init_factors(spark, sample.folder), "side", "id")
    vectors = np.stack(model["vec"])
    assert_array_equal(model["id"], np.r_[items, users])
    assert_array_equal(
        model["bias"], np.r_[np.zeros(len(items)), np.full(len(users), np.nan)]
    )
    assert np.unique(vectors, axis=0).shape == (len(model), 40)
    standard_error = 1 / np.sqrt(len(model))
    assert_allclose(vectors.mean(axis=0) / 0.01, 0, atol=5 * standard_error)
    assert_allclose(np.cov(vectors.T / 0.01), np.eye(40), atol=6 * standard_error)


@pytest.mark.parametrize("dataset", ["sample", "awkward"])
def test_sample_triplets_match_expected_distribution(spark, request, dataset):
    tables = request.getfixturevalue(dataset)
    users, items, interactions = build_interaction_matrix(tables)
    triplets = to_sorted_pandas(ranking.sample_triplets(spark, tables.folder))
    user_idx = np.searchsorted(users, triplets["user_id"])
    pos_idx = np.searchsorted(items, triplets["pos_item"])
    neg_idx = np.searchsorted(items, triplets["neg_item"])
    assert_array_equal(
        triplets["sample_id"], np.arange(max(100_000, interactions.sum()))
    )
    assert (
        interactions[user_idx, pos_idx].all()
        and not interactions[user_idx, neg_idx].any()
    )
    for indices, candidates in (
        (user_idx, np.eye(len(users), dtype=bool)),
        (pos_idx, interactions),
        (neg_idx, ~interactions),
    ):
        expected = len(triplets) * (
            candidates / candidates.sum(axis=1, keepdims=True)
        ).mean(axis=0)
        assert (
            abs(np.bincount(indices, minlength=len(expected)) - expected)
            <= 5 * np.sqrt(expected) + 5
        ).all()


def test_train_bpr_beats_popularity(spark, sample):
    assert_beats_popularity(
        to_sorted_pandas(ranking.train_bpr(spark, sample.folder)).set_index(
            ["side", "id"]
        ),
        sample,
    )


def test_resumed_training_reports_every_epoch(spark, sample):
    history = to_sorted_pandas(ranking.bpr_resume_training(spark, sample.folder))
    assert_array_equal(history["epoch"], np.arange(1, 21))
    assert_allclose(history["rate"], np.repeat([0.01, 0.008, 0.0064, 0.00512], 5))
    assert set(history["n_triplets"]) == {
        max(100_000, 100 * len(build_interaction_matrix(sample)[0]))
    }
    assert history["avg_loss"].between(0, 0.7).all()
    assert history["avg_loss"][19] < 0.95 * history["avg_loss"][0]


def test_holdout_ranking_beats_popularity(spark, sample):
    expected = sample.frame(f"""WITH pairs AS (
                SELECT user_id, item_id, min(rated_at) < {CUTOFF} AS is_past FROM rating_log
                WHERE {IDS_NOT_NULL} AND rated_at IS NOT NULL GROUP BY ALL),
            items AS (
                SELECT item_id, count(*) AS n,
                       coalesce(lead(item_id) OVER (ORDER BY item_id), min(item_id) OVER ()) AS rival_id
                FROM pairs WHERE is_past GROUP BY item_id)
            SELECT user_id, p.item_id, a.rival_id, (sign(a.n - b.n) + 1) / 2 AS popularity_wins
            FROM pairs p JOIN items a USING (item_id) JOIN items b ON b.item_id = a.rival_id
            WHERE NOT is_past AND user_id IN (SELECT user_id FROM pairs WHERE is_past)
              AND NOT EXISTS (FROM pairs own WHERE own.user_id = p.user_id AND own.item_id = a.rival_id)
            ORDER BY 1, 2""")
    actual = to_sorted_pandas(
        ranking.bpr_holdout_ranking(spark, sample.folder), "user_id", "item_id"
    )
    assert_array_equal(actual.iloc[:, :3], expected.iloc[:, :3])
    assert (actual["score"] > actual["rival_score"]).mean() > expected[
        "popularity_wins"
    ].mean() + 0.08


def test_holdout_ranking_beats_popularity_with_user_and_item_skew(
    spark, sample, tmp_path
):
    bucket_expr = "pmod(xxhash64(seq), 3)"
    id_exprs = (
        f"IF({bucket_expr} = 0, 1, user_id) AS user_id",
        f"IF({bucket_expr} = 1, 7, item_id) AS item_id",
    )
    log_df = inputs.rating_log(spark, sample.folder).selectExpr(
        "seq", *id_exprs, "rating", "rated_at"
    )
    log_df.write.parquet(f"{tmp_path}/rating_log.parquet")

    actual = to_sorted_pandas(ranking.bpr_holdout_ranking(spark, str(tmp_path)))
    user_counts = to_sorted_pandas(
        item_user_counts(split_positives(log_df, inputs.CUTOFF)[0])
    ).set_index("item_id")["n_users"]
    popularity_wins = (
        np.sign(
            actual["item_id"].map(user_counts) - actual["rival_id"].map(user_counts)
        )
        + 1
    ) / 2
    assert (
        actual["score"] > actual["rival_score"]
    ).mean() > popularity_wins.mean() + 0.05


def test_parameter_search_selects_best_trial(spark, sample):
    trials = to_sorted_pandas(ranking.bpr_parameter_search(spark, sample.folder), "auc")
    assert len(trials.drop_duplicates(["factors", "rate", "regularization"])) == 8
    assert trials["auc"][trials["is_best"]].tolist() == [trials["auc"].max()]
    assert trials["auc"].max() > 0.72
