"""Cluster near-duplicate embeddings: generate candidates with spherical-cap filters and verify by exact cosine."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tastegrid.functions.arrays import columns
from tastegrid.llm.balls import assign_tight_balls
from tastegrid.llm.buckets import (
    assign_cross_family_blocks,
    build_candidate_groups,
    compare_blocks,
)
from tastegrid.llm.cap_filters import CapFilters
from tastegrid.llm.components import connected_components, find_component_roots
from tastegrid.llm.embeddings import to_unit_matrix, select_valid_vectors
from tastegrid.llm.texts import counts_to_offsets
from tastegrid.plans.joins import lookup, lookup_each, broadcast_if_small
from tastegrid.plans.limits import get_vectors_per_block
from tastegrid.plans.staging import Staged, checkpoint, stage

LINK_SCHEMA = "id long, links long, root long"

# Comparing two blocks of this size computes about a million cosine similarities.
MOST_BLOCK_VECTORS = 1024

# For groups up to this many blocks, comparing all pairs is cheaper than finding a tight ball. The result is the same.
CROWDED_BLOCKS = 8


def find_duplicate_vectors(
    embeddings: DataFrame, cosine: float = 0.98, miss: float = 1e-5, seed: int = 42
) -> DataFrame:
    """Link embeddings that have the same ``label`` and a cosine similarity of at least ``cosine``.

    Returns one row per ``vec_id`` with ``n_links`` (the number of directly linked vectors), ``component_id`` (the
    smallest id in its connected component) and ``kept``. There are no false positives. The false negative rate is
    ``miss`` for pairs exactly at the threshold, far lower for closer pairs, and zero for exact duplicates.

    A vector has no links if it is null, empty or zero, contains a null or non-finite value, or has a null label.
    Vectors of different dimensions are never linked. Rows are deduplicated by ``vec_id``, keeping the smallest
    valid vector. Rows with a null id collapse into one kept row with a null component. Other columns are not
    read, and empty input returns no rows.

    Exact duplicates are processed as one vector. A large cluster within half the threshold angle of its mean costs
    one similarity per vector. Counting links in looser clusters requires a blockwise all-pairs comparison.
    """
    if not (0 < cosine <= 1 and 0 < miss < 1):
        raise ValueError("cosine must be in (0, 1] and miss in (0, 1)")
    valid = select_valid_vectors(embeddings.where("label IS NOT NULL"), ["label"])
    vectors = checkpoint(
        valid.selectExpr(
            "*", "concat(xxhash64(label, vec), ':', xxhash64(vec, label)) AS digest"
        )
    )
    digest_groups = stage(
        vectors.groupBy("digest").agg(
            expr("min(id) AS original"), expr("count(1) AS copies")
        )
    )
    annotated = lookup(vectors, digest_groups, "digest")
    deduplicated = annotated.where("id = original").selectExpr(
        "id", "label", "size(vec) AS dim", "vec", "copies"
    )

    links = _link_similar_vectors(
        deduplicated,
        CapFilters.designed(digest_groups.rows, cosine, miss, seed),
        cosine,
    )
    link_counts = stage(
        links.df.groupBy(expr("id AS original")).agg(expr("sum(links) AS links"))
    )
    roots = connected_components(links.df.select("id", "root")).select(
        "id AS original", "root"
    )
    linked = lookup_each(
        annotated.select("id", "original", "copies"), [link_counts, roots], "left"
    ).selectExpr(
        "id AS vec_id",
        "copies - 1 + coalesce(links, 0) AS links",
        "coalesce(root, original) AS root",
    )
    return (
        embeddings.selectExpr("bigint(vec_id) AS vec_id")
        .distinct()
        .join(linked, "vec_id", "left")
        .selectExpr(
            "vec_id",
            "coalesce(links, 0) AS n_links",
            "coalesce(root, vec_id) AS component_id",
        )
        .selectExpr("*", "vec_id <=> component_id AS kept")
    )


def _link_similar_vectors(
    vectors: DataFrame, filters: CapFilters, cosine: float
) -> Staged:
    """Return ``(id, links, root)`` rows: partial link counts to sum per vector, and roots connecting the vectors."""
    scoped = vectors.selectExpr("id", "xxhash64(label, dim) AS scope", "vec")
    bucketed = checkpoint(
        scoped.mapInArrow(
            partial(_decode, filters=filters), "id long, buckets array<long>"
        )
    )
    groups = build_candidate_groups(
        bucketed.selectExpr("id", "explode(buckets) AS bucket")
    )
    memberships = checkpoint(
        groups.groupBy("id").agg(expr("sort_array(collect_list(pivot)) AS pivots"))
    )

    block_size = min(MOST_BLOCK_VECTORS, get_vectors_per_block(vectors.sparkSession))
    group_sizes = (
        memberships.selectExpr("explode(pivots) AS pivot").groupBy("pivot").count()
    )
    large_groups = stage(group_sizes.where(f"count > {CROWDED_BLOCKS * block_size}"))
    if not large_groups.rows:
        return stage(
            _link_across_balls(
                vectors, memberships.selectExpr("*", "id AS ball"), cosine, block_size
            )
        )

    # Add every member of a ball to its home group, where they form one family and skip comparisons with each other.
    balls = assign_tight_balls(vectors, memberships, large_groups, cosine)
    assigned = memberships.join(broadcast_if_small(balls), "id", "left").selectExpr(
        "id",
        "array_union(array(coalesce(home, pivots[0])), pivots) AS pivots",
        "coalesce(ball, id) AS ball",
    )
    return stage(
        _link_across_balls(vectors, assigned, cosine, block_size).union(
            balls.df.select("id", "links", "ball")
        )
    )


def _link_across_balls(
    vectors: DataFrame, memberships: DataFrame, cosine: float, block_size: int
) -> DataFrame:
    """Find links between vectors that share one of their ``pivots`` but not their ``ball``."""
    # A pair is counted in its first shared group, so vectors with the same first group need not be compared again.
    members = memberships.selectExpr("*", "explode(pivots) AS pivot").selectExpr(
        "*",
        "1 AS weight",
        "struct(pivots[0] AS home, IF(pivots[0] = pivot, ball, NULL) AS ball) AS family",
    )
    blocks = vectors.join(
        broadcast_if_small(
            stage(assign_cross_family_blocks(members, block_size).drop("family"))
        ),
        "id",
    )
    return compare_blocks(
        blocks,
        partial(_link_block_pair, cosine=cosine),
        LINK_SCHEMA,
        apart=["label", "dim"],
    )


def _decode(
    batches: Iterator[pa.RecordBatch], filters: CapFilters
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dims = pc.list_value_length(batch["vec"]).to_numpy()
        for dim in np.unique(dims):
            dim_batch = batch.filter(dims == dim)
            rows, filter_ids = filters.passed(to_unit_matrix(dim_batch["vec"]))
            buckets = (filter_ids + dim_batch["scope"].to_numpy()[rows])[
                np.argsort(rows, kind="stable")
            ]
            bucket_lists = pa.ListArray.from_arrays(
                counts_to_offsets(np.bincount(rows)), buckets
            )
            yield pa.RecordBatch.from_pydict(
                {"id": dim_batch["id"], "buckets": bucket_lists}
            )


def _link_block_pair(
    rows: pa.Table, left: np.ndarray, right: np.ndarray, cosine: float
) -> dict:
    ids, copies, balls = columns(rows, "id", "copies", "ball")
    unit_vectors = to_unit_matrix(rows["vec"])
    is_match = (unit_vectors[left] @ unit_vectors[right].T >= cosine) & (
        balls[left, None] != balls[right]
    )
    if rows["low"][0] == rows["high"][0]:
        is_match = np.triu(is_match, 1)
    if is_match.any():
        earlier_groups = _earlier_group_memberships(rows)
        is_match &= earlier_groups[left] @ earlier_groups[right].T == 0
    src, dst = np.nonzero(is_match)
    src, dst = left[src], right[dst]
    links = (
        np.bincount(src, copies[dst], len(ids))
        + np.bincount(dst, copies[src], len(ids))
    ).astype(np.int64)
    return {
        "id": ids[links > 0],
        "links": links[links > 0],
        "root": find_component_roots(ids, src, dst)[links > 0],
    }


def _earlier_group_memberships(rows: pa.Table) -> np.ndarray:
    """Return the row-by-group incidence matrix for groups with a smaller pivot than the current group."""
    pivot_lists = rows["pivots"].combine_chunks()
    pivots = pivot_lists.flatten().to_numpy()
    row_indices = pivot_lists.value_parent_indices().to_numpy()
    is_earlier = pivots < rows["pivot"][0].as_py()
    unique_pivots, column_indices = np.unique(pivots[is_earlier], return_inverse=True)
    incidence = np.zeros((rows.num_rows, len(unique_pivots)), np.float32)
    incidence[row_indices[is_earlier], column_indices] = 1
    return incidence
