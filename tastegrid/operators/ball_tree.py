"""Find the farthest pair of points in each group using a distributed ball tree.

A group too large for one task is partitioned into up to 64 balanced nodes by a split tree fitted on a sample,
recursively until the nodes are small. At each level, node pairs are expanded into child pairs, pruning those whose
upper bound is below the largest known distance. Only the remaining pairs are compared point by point, and each task
applies the same pruning with smaller balls. Nodes and pairs stay in DataFrames, so group size and count are unlimited.

The search is exact. It takes roughly linear time on low-dimensional or structured data. For points distributed
uniformly on a high-dimensional sphere, pruning is ineffective and it degrades to a blockwise all-pairs comparison.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tastegrid.functions.arrays import (
    columns,
    distances,
    from_matrix,
    lengths,
    to_matrix,
)
from tastegrid.functions.balls import BoundingBalls, SplitTree, find_farthest_pair
from tastegrid.functions.vectors import vector_sum
from tastegrid.plans.joins import lookup
from tastegrid.plans.limits import get_vectors_per_block, get_parallelism, num_chunks
from tastegrid.plans.staging import Staged, checkpoint, stage
from tastegrid.plans.tiles import block_id_expr, map_tiles

log = logging.getLogger(__name__)

LEVEL_DEPTH = 6
SAMPLE_POINTS = 4096

# A node is keyed by its group and ``path``, its heap-order index in the group's tree of splits.
TREE_SCHEMA = (
    "group long, path long, slot long, vector array<double>, threshold double, tie long"
)
POINT_SCHEMA = "group long, path long, id long, vec array<double>"
BALL_SCHEMA = "parent long, n long, center array<double>, radius double, reach double"
PAIR_SCHEMA = "group long, a long, b long, n long, bound double, goal double"


@dataclass(frozen=True)
class Frontier:
    """The ``points`` labelled by node path, and the node ``pairs`` (``a <= b``) that may contain a farthest pair.

    For each pair, ``goal`` is a lower bound on its group's diameter and ``n`` is its point count.
    """

    points: DataFrame
    pairs: DataFrame
    pivots: DataFrame
    n_shipped: int

    @classmethod
    def of(cls, points: DataFrame, dim: int) -> Frontier:
        """Build the frontier from ``(group, id, vec)`` rows. Deduplicate vectors per group, keeping the lowest id."""
        leaf_size = max(4, get_vectors_per_block(points.sparkSession) // 2)
        distinct = checkpoint(
            points.groupBy("group", "vec").agg(
                expr("min(id) AS id"), expr("1L AS path")
            )
        )
        totals = distinct.groupBy("group", "path").agg(
            expr("count(1) AS n"), vector_sum("vec", dim).alias("total")
        )
        roots = totals.selectExpr(
            "group", "path", "n", "transform(total, x -> x / n) AS pivot"
        )
        roots = stage(
            roots,
            largest="nvl(max(n), 0)",
            in_small=f"nvl(sum(IF(n <= {leaf_size}, n, 0)), 0)",
        )
        pivots = roots.df.select("group", "pivot")
        root_pairs = roots.df.selectExpr(
            "group", "path AS a", "path AS b", "n", "0D AS goal"
        )
        if roots.metrics["largest"] <= leaf_size:
            return cls(distinct, root_pairs, pivots, roots.metrics["in_small"])

        nodes = roots.where(f"n > {leaf_size}")
        assigned = distinct
        pairs = root_pairs.where(f"n > {leaf_size}")
        while nodes.metrics["largest"] > leaf_size:
            assigned, children = _split_nodes(assigned, nodes, leaf_size)
            refined = _refine_pairs(pairs, children)
            pairs = refined.df
            pair_nodes = refined.df.selectExpr("group", "explode(array(a, b)) AS path")
            active_nodes = children.join(
                pair_nodes, ["group", "path"], "left_semi"
            ).select("group", "path", "n")
            nodes = stage(active_nodes.join(pivots, "group"), largest="max(n)")
            log.info(
                "%d pairs of %d nodes may still hold a diameter",
                refined.rows,
                nodes.rows,
            )
        unsplit = lookup(
            distinct,
            roots.where(f"n <= {leaf_size}").select("group"),
            "group",
            "left_semi",
        )
        pairs = pairs.unionByName(root_pairs.where(f"n <= {leaf_size}"))
        return cls(
            assigned.unionByName(unsplit),
            pairs,
            pivots,
            roots.metrics["in_small"] + refined.metrics["n"],
        )

    def farthest_pairs(self) -> DataFrame:
        """Return ``(group, diameter, point_a, point_b)`` per group. The two ids are equal for a single-vector group."""
        spark = self.points.sparkSession
        n_tiles = max(
            num_chunks(self.n_shipped, get_vectors_per_block(spark)),
            min(get_parallelism(spark), num_chunks(self.n_shipped, 256)),
        )
        pairs = self.pairs.selectExpr(
            "group",
            "a",
            "b",
            "goal",
            f"{block_id_expr('group, a, b', n_tiles)} AS tile",
        )
        pair_nodes = pairs.selectExpr(
            "group", "a", "b", "tile", "explode(array_distinct(array(a, b))) AS path"
        )
        inputs = [
            pairs.join(self.pivots, "group"),
            self.points.join(pair_nodes, ["group", "path"]),
        ]
        candidates = map_tiles(
            inputs,
            n_tiles,
            _compute_pair_distances,
            "group long, diameter double, point_a long, point_b long",
        )
        best = candidates.groupBy("group").agg(
            expr("max(struct(diameter, point_a, point_b)) AS best")
        )
        return best.select("group", "best.*")


def _split_nodes(
    points: DataFrame, nodes: Staged, leaf_size: int
) -> tuple[DataFrame, DataFrame]:
    """Split the nodes, returning their points labelled by child path and the child nodes with bounding balls."""
    block_size = get_vectors_per_block(points.sparkSession)
    join_key = "struct(group, path) AS node"
    chunk_count_sql = f"(n - 1) DIV {block_size} + 1"
    node_points = lookup(
        points.selectExpr("*", join_key), nodes.select(join_key, "n"), "node"
    ).drop("node")
    n_tiles = nodes.rows * num_chunks(nodes.metrics["largest"], block_size)

    def add_tile_id(df: DataFrame, chunk_sql: str = "0L") -> DataFrame:
        chunked = df.selectExpr("*", f"{chunk_sql} AS chunk")
        return chunked.selectExpr(
            "*", f"{block_id_expr('group, path', 2**62)} + chunk AS tile"
        )

    sample = node_points.where(
        f"{block_id_expr('id, vec, path', 'n')} < {SAMPLE_POINTS}"
    )
    fit = partial(_fit_tree, leaf_size=leaf_size)
    trees = map_tiles(
        [add_tile_id(nodes.df), add_tile_id(sample)], nodes.rows, fit, TREE_SCHEMA
    )
    replicas = add_tile_id(nodes.df, f"explode(sequence(0, {chunk_count_sql} - 1))")
    inputs = [
        replicas,
        trees.join(replicas.drop("pivot"), ["group", "path"]),
        add_tile_id(node_points, block_id_expr("id, vec", chunk_count_sql)),
    ]
    routed = checkpoint(
        map_tiles(inputs, n_tiles, _route_points, f"{POINT_SCHEMA}, {BALL_SCHEMA}")
    )
    children = (
        routed.where("n > 0")
        .groupBy("group", "parent", "path")
        .agg(
            expr("sum(n) AS n"),
            expr("first(center) AS center"),
            expr("max(radius) AS radius"),
            expr("max(reach) AS reach"),
            expr("max_by(vec, reach) AS outermost"),
        )
    )
    return routed.where("n IS NULL").select("group", "path", "id", "vec"), checkpoint(
        children
    )


def _refine_pairs(pairs: DataFrame, children: DataFrame) -> Staged:
    """Return child pairs whose upper bound is at least the largest distance between their group's outermost points."""
    ball_sql = "struct(path, n, center, radius, reach, outermost)"
    balls_by_parent = children.groupBy("group", "parent").agg(
        expr(f"sort_array(collect_list({ball_sql})) AS balls")
    )
    for side in "ab":
        pairs = pairs.join(
            balls_by_parent.toDF("group", side, f"balls_{side}"), ["group", side]
        )
    candidates = checkpoint(pairs.mapInArrow(_generate_child_pairs, PAIR_SCHEMA))
    lower_bounds = stage(candidates.groupBy("group").agg(expr("max(goal) AS goal")))
    return stage(
        lookup(candidates.drop("goal"), lower_bounds, "group")
        .where("bound >= goal")
        .drop("bound"),
        n="sum(n)",
    )


def _fit_tree(node: pa.Table, sample: pa.Table, leaf_size: int) -> Iterator[dict]:
    (group, path, n), sample = columns(node, "group", "path", "n"), sample.sort_by("id")
    # Target nodes smaller than the leaf size to allow for sampling error.
    depth = (
        min(LEVEL_DEPTH, int(1.5 * n[0] / leaf_size).bit_length())
        if n[0] > leaf_size
        else 0
    )
    tree = SplitTree.fit(
        to_matrix(sample["vec"]) - to_matrix(node["pivot"]),
        *columns(sample, "id"),
        depth,
    )
    slots = np.arange(len(tree.ties))
    keys = {
        "group": group.repeat(len(slots)),
        "path": path.repeat(len(slots)),
        "slot": slots,
    }
    yield {
        **keys,
        "vector": from_matrix(tree.vectors),
        "threshold": tree.thresholds,
        "tie": tree.ties,
    }


def _route_points(node: pa.Table, slots: pa.Table, points: pa.Table) -> Iterator[dict]:
    """Yield the points with their child paths, then each child's bounding ball with its outermost offset as ``vec``."""
    if not points.num_rows:
        return
    slots, (ids, groups, paths) = slots.sort_by("slot"), columns(
        points, "id", "group", "path"
    )
    tree = SplitTree(to_matrix(slots["vector"]), *columns(slots, "threshold", "tie"))
    offsets = to_matrix(points["vec"]) - to_matrix(node["pivot"])
    leaves, labels, counts = np.unique(
        tree.leaves(offsets, ids), return_inverse=True, return_counts=True
    )
    balls, outermost = BoundingBalls.around(offsets, labels, tree.vectors[leaves])
    child_paths = (paths[0] - 1) * (slots.num_rows // 2) + leaves
    yield {
        "group": groups,
        "path": child_paths[labels],
        "id": ids,
        "vec": points["vec"].combine_chunks(),
    }
    yield {
        "group": groups[outermost],
        "parent": paths[outermost],
        "path": child_paths,
        "n": counts,
        "center": from_matrix(balls.centers),
        "radius": balls.radii,
        "reach": balls.reaches,
        "vec": from_matrix(offsets[outermost]),
    }


def _generate_child_pairs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, (group, lower_bound, a, b) in enumerate(
            zip(*columns(batch, "group", "goal", "a", "b"))
        ):
            left, right = sides = [
                pa.Table.from_struct_array(batch[f"balls_{suffix}"][row].values)
                for suffix in "ab"
            ]
            left_balls, right_balls = (
                BoundingBalls(
                    to_matrix(side["center"]), *columns(side, "radius", "reach")
                )
                for side in sides
            )
            lower_bound = max(
                lower_bound,
                distances(*(to_matrix(side["outermost"]) for side in sides)).max(),
            )
            upper_bounds = left_balls.farthest_from(right_balls)
            left_idx, right_idx = np.nonzero(
                np.triu(upper_bounds >= lower_bound)
                if a == b
                else upper_bounds >= lower_bound
            )
            left_paths, n = columns(left.take(left_idx), "path", "n")
            right_paths, m = columns(right.take(right_idx), "path", "n")
            child_pairs = {
                "a": left_paths,
                "b": right_paths,
                "n": n + m * (left_paths != right_paths),
                "bound": upper_bounds[left_idx, right_idx],
            }
            yield pa.record_batch(
                {
                    "group": np.full(len(n), group),
                    **child_pairs,
                    "goal": np.full(len(n), lower_bound),
                }
            )


def _compute_pair_distances(pairs: pa.Table, points: pa.Table) -> Iterator[dict]:
    sort_keys = [(name, "ascending") for name in ("group", "a", "b")]
    pairs = pairs.sort_by(sort_keys)
    points = points.sort_by([*sort_keys, ("path", "ascending"), ("id", "ascending")])
    (ids, paths), vectors, endpoints = (
        columns(points, "id", "path"),
        to_matrix(points["vec"]),
        [],
    )
    starts = np.flatnonzero(np.diff(columns(points, "group", "a", "b")).any(axis=0)) + 1
    for (start, stop), pivot, lower_bound in zip(
        pairwise([0, *starts, len(ids)]), to_matrix(pairs["pivot"]), pairs["goal"]
    ):
        split = start + paths[start:stop].searchsorted(paths[stop - 1])
        right = vectors[split:stop] - pivot
        row, column = find_farthest_pair(
            vectors[start:split] - pivot if split > start else right,
            right,
            lower_bound.as_py(),
        )
        endpoints.append((start + row, split + column))
    a, b = np.transpose(endpoints)
    yield {
        "group": pairs["group"].combine_chunks(),
        "diameter": lengths(vectors[a] - vectors[b]),
        "point_a": np.minimum(ids[a], ids[b]),
        "point_b": np.maximum(ids[a], ids[b]),
    }
