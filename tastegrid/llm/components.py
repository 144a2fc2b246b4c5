"""Connected components of a distributed edge list, or of in-memory edges within a single task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tastegrid.plans.joins import lookup_each
from tastegrid.plans.staging import Staged, stage


def connected_components(edges_df: DataFrame) -> Staged:
    """Return ``(id, root)`` for each non-root node, where ``root`` is the smallest node in its component.

    ``edges_df`` must have two columns. In each iteration, a node takes its smallest neighbour as its parent.
    An edge to a parent is redirected to the grandparent, and any other edge is replaced by one between the two
    parents. The edge count never grows, and path lengths halve.
    """
    edges = _orient_edges(edges_df.toDF("a", "b").withColumn("moved", lit(True)))
    while edges.metrics["moved"]:
        parents = stage(edges.df.groupBy("id").agg(expr("min(root) AS parent")))
        with_parents = lookup_each(
            edges.df, [parents, parents.select("id AS root", "parent AS above")], "left"
        )
        edges = _orient_edges(
            with_parents.selectExpr(
                "IF(root = parent, id, parent) AS a",
                "coalesce(above, root) AS b",
                "root != parent OR above IS NOT NULL AS moved",
            )
        )
    return edges.select("id", "root")


def find_component_roots(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest ID in each ID's component. Edge endpoints ``left`` and ``right`` index into ``ids``."""
    unique_ids, inverse = np.unique(ids, return_inverse=True)
    root = np.arange(len(unique_ids))
    left = inverse[left]
    right = inverse[right]
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    return unique_ids[root[inverse]]


def _orient_edges(edges_df: DataFrame) -> Staged:
    grouped = edges_df.where("a != b").groupBy(
        expr("greatest(a, b) AS id"), expr("least(a, b) AS root")
    )
    return stage(grouped.agg(expr("bool_or(moved) AS moved")), moved="count_if(moved)")
