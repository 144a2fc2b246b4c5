"""Collaborative filtering queries for neighbours, rating predictions and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tastegrid.jobs import collaborative
from tastegrid.operators import evaluation, feedback, neighborhood
from tastegrid.plans.staging import new_scratch_path
from tastegrid.queries import inputs
from tastegrid.sources.store import publish_tables

TARGET_USER_ID = 600


def cf_recommend_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return one user's top five user-based and top five item-based recommendations from the ratings file."""
    file = inputs.TextFile.restore(spark, folder, "rating_lines")
    version = collaborative.recommend_for_user(
        spark, file.path, TARGET_USER_ID, new_scratch_path(spark, "one-user")
    )
    return version.read("lists").selectExpr("method", "rank", "item_id", "score")


def latent_recommend_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's ten nearest neighbours in a five-factor latent space and the five items they rate highest."""
    version = collaborative.publish_latent(
        inputs.rating_log(spark, folder), new_scratch_path(spark, "latent")
    )
    neighbors = (
        version.read("neighbors")
        .groupBy("user_id")
        .agg(expr("sort_array(collect_list(neighbor_id)) AS ids"))
    )
    recs = version.read("lists").groupBy("user_id")
    return (
        version.read("coordinates")
        .join(neighbors, "user_id", "left")
        .join(
            recs.agg(
                expr("sort_array(collect_list(struct(rank, item_id, score))) AS best")
            ),
            "user_id",
            "left",
        )
        .selectExpr(
            "user_id",
            "nvl(ids, array()) AS neighbor_ids",
            "nvl(best.item_id, array()) AS item_ids",
            "nvl(best.score, array()) AS scores",
        )
    )


def recommend_user_based(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend the top five items for each user based on their ten most similar users."""
    rating_log = inputs.rating_log(spark, folder)
    return collaborative.publish_user_based(
        rating_log, new_scratch_path(spark, "user-based")
    ).read("lists")


def recommend_item_based(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend the top five items for each user based on their ratings of each item's ten most similar items."""
    rating_log = inputs.rating_log(spark, folder)
    return collaborative.publish_item_based(
        rating_log, new_scratch_path(spark, "item-based")
    ).read("lists")


def recommendation_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Publish item-based recommendations at the cutoff, refresh with the remaining ratings and return the changes."""
    rating_log = inputs.rating_log(spark, folder)
    output = new_scratch_path(spark, "refreshed")
    is_before_cutoff = f"(rated_at < '{inputs.CUTOFF}') IS TRUE"
    collaborative.refresh_item_based(rating_log.where(is_before_cutoff), 0, output)
    return collaborative.refresh_item_based(
        rating_log.where(f"NOT {is_before_cutoff}"), 1, output
    ).read("changes")


def recommend_with_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend five items per target user, padding user-based recommendations with popular items."""
    rating_log = inputs.rating_log(spark, folder)
    users = inputs.target_users(spark, folder)
    counts = feedback.item_user_counts(
        feedback.implicit_positives(rating_log.where(neighborhood.TARGET_ITEMS))
    )
    return neighborhood.fill_with_popular(
        neighborhood.recommend_user_based(rating_log, users), users, counts
    )


def item_cosine_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the adjusted cosine similarity between target and candidate items that share a rater."""
    return neighborhood.item_cosine_pairs(inputs.utility(spark, folder))


def user_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Find each target user's ten most similar users."""
    return neighborhood.user_neighbors(
        inputs.utility(spark, folder), inputs.target_users(spark, folder)
    )


def user_neighbors_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Find ten approximate nearest neighbours for every user."""
    return neighborhood.approximate_user_neighbors(inputs.utility(spark, folder))


def user_based_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each target user's rating for every target item rated by one of their neighbours."""
    utility = inputs.utility(spark, folder)
    neighbors = neighborhood.user_neighbors(utility, inputs.target_users(spark, folder))
    return neighborhood.user_based_scores(utility, neighbors)


def item_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the item-based model for scoring: each target item's ten most similar candidate items."""
    neighbors = neighborhood.item_neighbors(inputs.utility(spark, folder))
    return publish_tables(
        new_scratch_path(spark, "item-neighbors"), neighbors=neighbors
    ).read("neighbors")


def item_based_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each user's rating for every target item with at least one neighbour they have rated."""
    utility = inputs.utility(spark, folder)
    return neighborhood.item_based_scores(utility, neighborhood.item_neighbors(utility))


def similar_items(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten most similar items for every item in the catalogue."""
    return neighborhood.item_neighbors(
        inputs.utility(spark, folder), targets=None, pool=None
    )


def cf_holdout_error(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each method's prediction coverage and RMSE on the target users' held-out ratings."""
    ratings = inputs.rating_log(spark, folder)
    train = ratings.where(f"rated_at < '{inputs.CUTOFF}'")
    test = ratings.where(f"rated_at >= '{inputs.CUTOFF}'")
    return evaluation.prediction_errors(train, test, inputs.target_users(spark, folder))
