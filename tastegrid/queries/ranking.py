"""Queries for training, serving and evaluating the ranking model."""

from __future__ import annotations

from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from tastegrid.jobs import ranking
from tastegrid.operators import (
    evaluation,
    factors,
    feedback,
    retrieval,
    training,
    unseen,
)
from tastegrid.operators.schedule import TrainingSettings
from tastegrid.plans.staging import new_scratch_path, stage
from tastegrid.queries import inputs
from tastegrid.sources.tables import read_table

RESUMED_SETTINGS = TrainingSettings(decay_every=5)
WARM_START_SETTINGS = TrainingSettings(epochs=5)
HOLDOUT_SETTINGS = TrainingSettings(
    factors=32, epochs=12, triplets_per_user=60, rate=0.15, regularization=0.04
)
# Trials run in parallel, so a model is partitioned into blocks only when its size requires it.
SEARCH_GRID = [
    replace(
        HOLDOUT_SETTINGS,
        epochs=9,
        blocks=1,
        factors=n_factors,
        rate=learning_rate,
        regularization=regularization,
    )
    for n_factors, learning_rate, regularization in product(
        (8, 24), (0.1, 0.2), (0.01, 0.04)
    )
]


def bpr_score_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score the request file with a model trained on the ratings file."""
    ratings = inputs.TextFile.restore(spark, folder, "rating_lines")
    requests = inputs.TextFile.restore(spark, folder, "request_lines")
    version = ranking.score_request_file(
        spark, ratings.path, requests.path, new_scratch_path(spark, "scored-file")
    )
    return requests.renumber(version.read("scores").drop("pair"))


def bpr_recommend_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train on pre-cutoff data, recommend each user's top five unseen items and flag the holdout hits."""
    rating_log = inputs.rating_log(spark, folder)
    return ranking.recommend_unseen(
        rating_log, inputs.CUTOFF, new_scratch_path(spark, "unseen")
    ).read("lists")


def init_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the randomly initialized factors used to start training."""
    return factors.init_factors(factors.model_ids(inputs.positives(spark, folder)))


def sample_triplets(spark: SparkSession, folder: str) -> DataFrame:
    """Sample one epoch of training triplets, sized to the larger of the positive count and the default epoch size."""
    positives = stage(inputs.positives(spark, folder))
    return unseen.sample_triplets(
        positives.df, max(TrainingSettings.triplets, positives.rows)
    )


def bpr_margins(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the stored model's score margin for each logged preference triplet."""
    margins = factors.bpr_margins(
        _read_preference_triplets(spark, folder),
        inputs.read_factor_model(spark, folder),
    )
    return margins.selectExpr("triplet_id", "margin", "probability", "weight")


def bpr_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the stored model's mean loss on the logged preference triplets."""
    return factors.bpr_loss(
        _read_preference_triplets(spark, folder),
        inputs.read_factor_model(spark, folder),
    )


def bpr_step(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored model's parameters after one gradient step on the logged preference triplets.

    Each bias is appended to its factor vector as the last dimension.
    """
    params = factors.bpr_step(
        _read_preference_triplets(spark, folder),
        inputs.read_factor_model(spark, folder),
    ).rows()
    return params.selectExpr(
        "side", "id", "posexplode(nvl2(bias, vec || array(bias), vec)) AS (dim, value)"
    )


def train_bpr(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model on the full rating log and return the published factors."""
    version = ranking.train_model(
        inputs.positives(spark, folder), new_scratch_path(spark, "model")
    )
    return factors.union_factor_tables(
        version.read("user_factors"), version.read("item_factors")
    )


def bpr_resume_training(spark: SparkSession, folder: str) -> DataFrame:
    """Train with learning rate decay, stop halfway, resume from the checkpoint and return the loss history."""
    positives = inputs.positives(spark, folder)
    output = new_scratch_path(spark, "resumed-model")
    ranking.train_model(
        positives, output, RESUMED_SETTINGS, stop_after=RESUMED_SETTINGS.epochs // 2
    )
    return ranking.train_model(positives, output, RESUMED_SETTINGS).read("history")


def bpr_warm_start(spark: SparkSession, folder: str) -> DataFrame:
    """Warm-start from the stored model, train on the rating log and return the updated factors."""
    base_model = inputs.read_factor_model(spark, folder)
    positives = inputs.positives(spark, folder)
    version = ranking.update_model(
        base_model,
        positives,
        new_scratch_path(spark, "updated-model"),
        WARM_START_SETTINGS,
    )
    return factors.union_factor_tables(
        version.read("user_factors"), version.read("item_factors")
    )


def bpr_holdout_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Score held-out positives and their paired negatives with a model trained only on pre-cutoff data."""
    train, test = feedback.split_positives(
        inputs.rating_log(spark, folder), inputs.CUTOFF
    )
    model = training.train_bpr(train, HOLDOUT_SETTINGS).model
    return evaluation.score_rivals(evaluation.rival_pairs(train, test), model)


def bpr_parameter_search(spark: SparkSession, folder: str) -> DataFrame:
    """Grid-search factor count, learning rate and regularization by held-out AUC, and publish the best model."""
    train, test = feedback.split_positives(
        inputs.rating_log(spark, folder), inputs.CUTOFF
    )
    return ranking.search_parameters(
        train, test, new_scratch_path(spark, "search"), SEARCH_GRID
    ).read("trials")


def score_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Score each request with the stored model, falling back to item popularity and then to 0."""
    tables = [
        read_table(spark, folder, name)
        for name in ("score_requests", "user_factors", "item_factors")
    ]
    positives = inputs.positives(spark, folder)
    return ranking.score_requests(
        *tables, positives, new_scratch_path(spark, "scores")
    ).read("scores")


def model_top_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return each target user's top five unseen items under the stored model."""
    model = inputs.read_factor_model(spark, folder)
    users = inputs.target_users(spark, folder)
    return retrieval.top_unseen_items(model, inputs.positives(spark, folder), users)


def model_top_items_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate top five unseen items for every user in the stored model."""
    return retrieval.approximate_top_unseen_items(
        inputs.read_factor_model(spark, folder), inputs.positives(spark, folder)
    )


def model_user_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each target user's AUC: how often the stored model ranks their positives above other items."""
    model = inputs.read_factor_model(spark, folder)
    users = inputs.target_users(spark, folder)
    return retrieval.user_auc(model, inputs.positives(spark, folder), users)


def ranking_hit_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the hit rates of the stored model and a popularity baseline on the target users' held-out positives."""
    train, test = feedback.split_positives(
        inputs.rating_log(spark, folder), inputs.CUTOFF
    )
    return evaluation.hit_rates(
        inputs.read_factor_model(spark, folder),
        train,
        test,
        inputs.target_users(spark, folder),
    )


def _read_preference_triplets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "preference_triplets")
