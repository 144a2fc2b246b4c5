"""Cluster large groups of near-duplicate embeddings without pairwise comparisons.

Angular distance satisfies the triangle inequality, so all vectors within half the threshold angle of a center match
each other. One such ball is tested around the centroid of each large candidate group, costing one cosine per vector.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tastegrid.plans.joins import lookup
from tastegrid.plans.staging import Staged, checkpoint, stage

# Well above the rounding error of a cosine, so that a ball contains no false-positive pairs.
MARGIN = 1e-9

# Squared norms that neither overflow nor lose precision. Other vectors fall back to the regular comparison.
SAFE_SQUARED_NORM_RANGE = "BETWEEN 1e-200D AND 1e200D"


def assign_tight_balls(
    vectors: DataFrame, memberships: DataFrame, large_groups: Staged, cosine: float
) -> Staged:
    """Return ``(id, ball, home, links)`` for the vectors inside a ball. Each vector is assigned to at most one.

    ``vectors`` has ``id``, ``label``, ``dim``, ``vec`` and ``copies``; ``memberships`` has each id's sorted ``pivots``;
    ``large_groups`` has the member ``count`` of each ``pivot`` to test. ``ball`` is the smallest member id, ``home``
    is the smallest pivot of any member, and ``links`` counts the other members, including their copies.
    """
    candidates = lookup(
        memberships.selectExpr("id", "pivots[0] AS home", "explode(pivots) AS pivot"),
        large_groups,
        "pivot",
    )
    largest_group = candidates.groupBy("id", "home").agg(
        expr("max(struct(count, pivot)).pivot AS pivot")
    )
    with_norms = vectors.join(largest_group, "id").selectExpr(
        "struct(pivot, label, dim) AS crowd",
        "id",
        "home",
        "copies",
        "vec",
        f"{_dot_sql('vec', 'vec')} AS square",
    )
    members = checkpoint(with_norms.where(f"square {SAFE_SQUARED_NORM_RANGE}"))

    center_cosine = f"try_divide({_dot_sql('vec', 'center')}, sqrt(square * {_dot_sql('center', 'center')}))"
    near_center = lookup(members, _compute_centers(members), "crowd").where(
        f"{center_cosine} >= {math.sqrt((1 + cosine) / 2) + MARGIN}D"
    )
    ball_members = checkpoint(near_center.select("crowd", "id", "home", "copies"))
    balls = ball_members.groupBy("crowd").agg(
        expr("min(id) AS ball"), expr("min(home) AS home"), expr("sum(copies) AS total")
    )
    assignments = lookup(ball_members.drop("home"), stage(balls), "crowd")
    return stage(
        assignments.selectExpr("id", "ball", "home", "total - copies AS links")
    )


def _compute_centers(members: DataFrame) -> Staged:
    """Compute each group's center as the sum of its unit vectors."""
    components = members.selectExpr(
        "crowd", "sqrt(square) AS length", "posexplode(vec) AS (axis, value)"
    )
    sums = components.groupBy("crowd", "axis").agg(expr("sum(value / length) AS value"))
    return stage(
        sums.groupBy("crowd").agg(
            expr("sort_array(collect_list(struct(axis, value))).value AS center")
        )
    )


def _dot_sql(a: str, b: str) -> str:
    return f"aggregate(zip_with({a}, {b}, (x, y) -> double(x) * y), 0D, (total, x) -> total + x)"
