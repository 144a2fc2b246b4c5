"""Queries that clean and summarize the rating log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastegrid.jobs.ingest import CurrentRatings
from tastegrid.operators import feedback, matrices, unseen
from tastegrid.plans.joins import filter_by_selection
from tastegrid.plans.staging import checkpoint, new_scratch_path
from tastegrid.queries import inputs
from tastegrid.sources.store import publish_tables

NUM_DENSE_ITEMS = 1000

# Predicates that split the log into batches by event time. Every row matches exactly one.
LOG_BATCH_FILTERS = (
    "rated_at < '2024-01-01' OR rated_at IS NULL",
    f"rated_at >= '2024-01-01' AND rated_at < '{inputs.CUTOFF}'",
    f"rated_at >= '{inputs.CUTOFF}'",
)


def valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the rating log to valid ratings."""
    return feedback.valid_ratings(inputs.rating_log(spark, data_dir))


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid rating for each user-item pair."""
    return feedback.latest_ratings(inputs.rating_log(spark, data_dir))


def user_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each user's current ratings."""
    return feedback.user_means(latest_ratings(spark, data_dir))


def ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the full log into the current ratings table in batches and return the resulting table."""
    log_df = inputs.rating_log(spark, data_dir)
    table = CurrentRatings(spark, new_scratch_path(spark, "current-ratings"))
    for batch_filter in LOG_BATCH_FILTERS:
        table.merge(log_df.where(batch_filter))
    return table.read()


def utility_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the current ratings with user means and mean-centered values for the similarity jobs."""
    version = publish_tables(
        new_scratch_path(spark, "utility"), utility=inputs.utility(spark, data_dir).df
    )
    return version.read("utility").drop("first_seq")


def dense_rating_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense vector of each target user's ratings of the target items, filling missing ratings with 0."""
    users = inputs.target_users(spark, data_dir).dropna().distinct()
    log_df = filter_by_selection(
        inputs.rating_log(spark, data_dir).where(
            f"item_id BETWEEN 1 AND {NUM_DENSE_ITEMS}"
        ),
        users,
        "user_id",
    )
    entries = feedback.latest_ratings(log_df).selectExpr(
        "user_id AS id", "item_id - 1 AS dim", "rating AS value"
    )
    return matrices.matrix_rows(entries, NUM_DENSE_ITEMS, users.toDF("id")).toDF(
        "user_id", "n_rated", "vec"
    )


def implicit_positives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct items each user interacted with, regardless of rating."""
    return feedback.item_lists(inputs.positives(spark, data_dir))


def item_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign contiguous indices to items for negative sampling."""
    return feedback.item_catalog(inputs.positives(spark, data_dir)).df


def interaction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, density and skew of the implicit feedback."""
    return feedback.interaction_stats(inputs.positives(spark, data_dir))


def item_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users per item."""
    return feedback.item_user_counts(inputs.positives(spark, data_dir))


def popularity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's log-scaled user count, the fallback score for cold-start users."""
    return feedback.popularity_scores(item_user_counts(spark, data_dir)).df


def popular_unseen_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the five most popular unseen items to each user, as a baseline for personalized models."""
    positives = checkpoint(inputs.positives(spark, data_dir))
    popularity = feedback.popularity_scores(feedback.item_user_counts(positives))
    recommendations = unseen.popular_unseen_items(
        positives, popularity.df, positives.select("user_id").distinct()
    )
    return recommendations.drop("n_users")


def item_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct user count per item from stored monthly sketches."""
    sketches = feedback.monthly_reach_sketches(inputs.rating_log(spark, data_dir))
    return feedback.estimated_reach(
        publish_tables(new_scratch_path(spark, "reach"), months=sketches).read("months")
    )
