"""Build recommender input tables from a ratings log.

The log has ``user_id``, ``item_id``, ``rating`` and ``seq`` (arrival order). For explicit feedback, a rating of
0 or less means "seen, not rated". For implicit feedback, every row with both ids is a positive interaction.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from tastegrid.functions.vectors import is_finite
from tastegrid.plans.joins import repartition_for_aggregation, lookup
from tastegrid.plans.ranking import top_n, with_index
from tastegrid.plans.staging import Staged, checkpoint, stage
from tastegrid.sources.tables import require_columns

LOG_COLUMNS = "seq bigint, user_id bigint, item_id bigint, rating double"
PAIR_COLUMNS = "user_id bigint, item_id bigint"
IDS_NOT_NULL = "user_id IS NOT NULL AND item_id IS NOT NULL"

# 2^13 registers: at most about 4 KB per sketch, and a standard error of 1.2%.
SKETCH_PRECISION = 13


def valid_ratings(log_df: DataFrame) -> DataFrame:
    """Return the rows with non-null ids and a finite rating above 0."""
    return (
        require_columns(log_df, LOG_COLUMNS)
        .where(f"{IDS_NOT_NULL} AND rating > 0")
        .where(is_finite("rating"))
    )


def merge_ratings(ratings: DataFrame) -> DataFrame:
    """Deduplicate rows with the :func:`latest_ratings` schema, keeping the latest rating per user-item pair.

    Input order and duplicate rows do not affect the result.
    """
    return ratings.groupBy("user_id", "item_id").agg(
        expr("max_by(rating, last_seq) AS rating"),
        expr("min(first_seq) AS first_seq"),
        expr("max(last_seq) AS last_seq"),
    )


def latest_ratings(log_df: DataFrame) -> DataFrame:
    """Return the latest valid ``rating`` for each user-item pair, with ``first_seq`` and ``last_seq``.

    A later rating of 0 does not overwrite a valid rating.
    """
    return merge_ratings(
        valid_ratings(log_df).selectExpr("*", "seq AS first_seq", "seq AS last_seq")
    )


def user_means(ratings: DataFrame) -> DataFrame:
    """Compute ``(user_id, n_items, user_mean)`` from ratings with one row per user-item pair.

    If all of a user's ratings are equal, the mean is exactly that value, so centering leaves no floating-point
    error that could cause spurious correlations.
    """
    mean_expr = "IF(min(rating) = max(rating), min(rating), avg(rating))"
    return ratings.groupBy("user_id").agg(
        expr("count(1) AS n_items"), expr(f"{mean_expr} AS user_mean")
    )


def utility_matrix(log_df: DataFrame) -> Staged:
    """Return ``(user_id, item_id, rating, user_mean, centered, first_seq)`` for each pair's latest valid rating."""
    return centered_ratings(
        latest_ratings(
            repartition_for_aggregation(valid_ratings(log_df), "user_id", "item_id")
        )
    )


def centered_ratings(latest_df: DataFrame) -> Staged:
    """Build the :func:`utility_matrix` by mean-centering the output of :func:`latest_ratings` per user.

    Means are aggregated and joined back to avoid skew; a window would put all of a heavy user's ratings in one task.
    """
    ratings = stage(latest_df.drop("last_seq"))
    means = stage(user_means(ratings.df).drop("n_items"))
    matrix = lookup(ratings.df, means, "user_id").selectExpr(
        "user_id",
        "item_id",
        "rating",
        "user_mean",
        "rating - user_mean AS centered",
        "first_seq",
    )
    return stage(matrix)


def implicit_positives(log_df: DataFrame) -> DataFrame:
    """Return the distinct non-null ``(user_id, item_id)`` pairs, regardless of rating."""
    return require_columns(log_df, PAIR_COLUMNS).where(IDS_NOT_NULL).distinct()


def split_positives(log_df: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Split pairs into those first seen before ``cutoff`` and the rest. Rows with a null ``rated_at`` are ignored."""
    grouped = log_df.where(f"{IDS_NOT_NULL} AND rated_at IS NOT NULL").groupBy(
        "user_id", "item_id"
    )
    pairs = checkpoint(grouped.agg((F.min("rated_at") < cutoff).alias("is_past")))
    return pairs.where("is_past").drop("is_past"), pairs.where("NOT is_past").drop(
        "is_past"
    )


def item_lists(positives: DataFrame) -> DataFrame:
    """Collect each user's item ids into an ascending array for export.

    An array can be as large as the item catalog, so no operator in this package reads this format.
    """
    return positives.groupBy("user_id").agg(
        expr("count(1) AS n_items"),
        expr("sort_array(collect_list(item_id)) AS item_ids"),
    )


def item_catalog(positives: DataFrame) -> Staged:
    """Return ``(item_id, item_idx)``, assigning each distinct item a zero-based index in id order."""
    return with_index(positives.select("item_id").distinct(), ["item_id"], "item_idx")


def interaction_stats(positives: DataFrame) -> DataFrame:
    """Return one row with the size, density and maximum user and item degrees of the implicit feedback."""
    endpoints = positives.selectExpr(
        "stack(2, true, user_id, false, item_id) AS (is_user, id)"
    )
    totals = (
        endpoints.groupBy("is_user", "id")
        .count()
        .selectExpr(
            "count_if(is_user) AS n_users",
            "count_if(NOT is_user) AS n_items",
            "coalesce(sum(count) FILTER (WHERE is_user), 0) AS n_positives",
            "coalesce(max(count) FILTER (WHERE is_user), 0) AS max_user_items",
            "coalesce(max(count) FILTER (WHERE NOT is_user), 0) AS max_item_users",
        )
    )
    density_expr = "try_divide(n_positives, double(n_users) * n_items) AS density"
    return totals.selectExpr(
        "n_users",
        "n_items",
        "n_positives",
        density_expr,
        "max_user_items",
        "max_item_users",
    )


def item_user_counts(positives: DataFrame) -> DataFrame:
    """Count users per item as ``(item_id, n_users)``. The input pairs must be distinct."""
    return positives.groupBy("item_id").agg(expr("count(1) AS n_users"))


def popularity_scores(counts: DataFrame) -> Staged:
    """Add a ``score`` to :func:`item_user_counts`: min-max scaled ``ln(1 + n_users)``, or 0.5 if all are equal."""
    staged = stage(counts, fewest="min(n_users)", most="max(n_users)")
    min_users = staged.metrics["fewest"]
    max_users = staged.metrics["most"]
    scaled_expr = f"(log1p(n_users) - log1p({min_users})) / (log1p({max_users}) - log1p({min_users}))"
    scores = staged.df.selectExpr(
        "item_id",
        "n_users",
        f"{'0.5D' if min_users == max_users else scaled_expr} AS score",
    )
    return replace(staged, df=scores, size=staged.size + 8 * staged.rows)


def segment_top_items(
    positives: DataFrame, members: DataFrame, n: int = 5
) -> DataFrame:
    """Return ``(segment, rank, item_id, n_users, share)`` for the top ``n`` items by user count in each segment.

    ``members`` maps users to segments as ``(user_id, segment)``.
    """
    staged = stage(members)
    counts = (
        lookup(positives, staged, "user_id")
        .groupBy("segment", "item_id")
        .agg(expr("count(1) AS n_users"))
    )
    top_items = top_n(counts, ["segment"], [desc("n_users"), "item_id"], n)
    with_sizes = top_items.join(staged.df.groupBy("segment").count(), "segment")
    return with_sizes.selectExpr(
        "segment", "rank", "item_id", "n_users", "n_users / count AS share"
    )


def monthly_reach_sketches(log_df: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of users per item and calendar month. A null ``rated_at`` gives a null month."""
    monthly = log_df.where(IDS_NOT_NULL).groupBy(
        "item_id", expr("trunc(to_date(rated_at), 'month') AS month")
    )
    return monthly.agg(expr(f"hll_sketch_agg(user_id, {SKETCH_PRECISION}) AS users"))


def estimated_reach(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct users per item, as ``(item_id, n_months, approx_users)``."""
    return sketches.groupBy("item_id").agg(
        expr("int(count(1)) AS n_months"),
        expr("greatest(hll_sketch_estimate(hll_union_agg(users)), 1) AS approx_users"),
    )
