"""Merkle trees with a fan-out of 16, each stored as an append-only log of its nodes in postorder.

A builder takes an aligned range of nodes, appends them in order, and appends each parent right after its last
child. In postorder, a node's position is determined by the sizes of the preceding subtrees, so builders can run
independently. Their subtree roots are the input to the next tier of builders. Inclusion proofs read siblings at
the computed positions; the proof path above a builder is computed once and shared by all its leaves.

Hashes are lowercase hexadecimal SHA-256, and a parent is the hash of its children's concatenated hex digests.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tastegrid.llm.records import SizedRecord, map_records, iter_records
from tastegrid.plans.limits import num_chunks, get_shuffle_partitions, get_rows_per_task
from tastegrid.plans.staging import checkpoint
from tastegrid.plans.tiles import MAX_TASKS

LEVEL_BITS = 4
FAN_OUT = 1 << LEVEL_BITS
HASH_CHARS = 64

SEGMENT_SCHEMA = "tree long, builder long, n_leaves long, positions array<long>, hashes array<string>"

# The concatenated left and right sibling hashes at each level, from the bottom up.
PROOF_TYPE = "array<struct<left: string, right: string>>"


def height(n_leaves: int) -> int:
    """Return the number of levels above the leaves. A single leaf is its own root."""
    return -(-(n_leaves - 1).bit_length() // LEVEL_BITS)


def log_positions(level: int, node_indices: np.ndarray, n_leaves: int) -> np.ndarray:
    """Return the log positions of the nodes at the given indices within a level.

    Leaf ``e`` is preceded by ``e // 16^k`` complete subtrees of height ``k``, and a node is stored ``level``
    positions after its last leaf.
    """
    last_leaves = np.minimum(node_indices + 1 << LEVEL_BITS * level, n_leaves) - 1
    return (last_leaves[:, None] >> LEVEL_BITS * np.arange(height(n_leaves) + 1)).sum(
        axis=1
    ) + level


def compute_root_from_proof(leaf: str, proof: str) -> Column:
    """Compute the Merkle root from a leaf hash and its inclusion proof."""
    return expr(
        f"aggregate({proof}, {leaf}, (node, run) -> sha2(concat(run.left, node, run.right), 256))"
    )


@dataclass(frozen=True)
class Tier:
    """Log segments covering ``levels`` levels from ``level`` upwards, built from at most ``n_nodes`` input nodes.

    Each row of ``segments`` holds one builder's ``positions`` and ``hashes``, ending with its subtree root.
    """

    segments: DataFrame
    level: int
    levels: int
    n_nodes: int

    @classmethod
    def build(cls, nodes: DataFrame, level: int, levels: int, n_nodes: int) -> Tier:
        """Build a tier from ``(tree, n_leaves, place, hash)`` nodes. Roots of shorter trees pass through unchanged."""
        grouped = _partition_by_builder(nodes, levels, n_nodes).groupBy(
            "tree", "builder", "n_leaves"
        )
        builder_inputs = grouped.agg(
            expr("sort_array(collect_list(struct(place, hash))).hash AS nodes")
        )
        segments = map_records(
            builder_inputs,
            partial(_build_segments, level=level, levels=levels),
            SEGMENT_SCHEMA,
        )
        return cls(checkpoint(segments), level, levels, n_nodes)

    def tops(self) -> DataFrame:
        """Return the subtree roots and their log ``position``. These are the next tier's input nodes."""
        root_exprs = (
            "element_at(hashes, -1) AS hash",
            "element_at(positions, -1) AS position",
        )
        return self.segments.selectExpr(
            "tree", "n_leaves", "builder AS place", *root_exprs
        )

    def below_tops(self) -> DataFrame:
        """Return ``(tree, position, hash)`` for all nodes except the subtree roots."""
        entries_expr = "inline(slice(arrays_zip(positions, hashes), 1, size(hashes) - 1)) AS (position, hash)"
        return self.segments.selectExpr("tree", entries_expr)

    def prove(self, requests: DataFrame, upper_proofs: DataFrame) -> DataFrame:
        """Add a ``proof`` column to ``(tree, place, ...)`` rows that identify distinct input nodes of this tier.

        ``upper_proofs`` holds the proofs of the subtree roots returned by :meth:`tops`.
        """
        packed = requests.selectExpr("tree", "place", "struct(*) AS row")
        grouped = _partition_by_builder(packed, self.levels, self.n_nodes).groupBy(
            "tree", "builder"
        )
        proof_inputs = (
            grouped.agg(expr("collect_list(row) AS rows"))
            .join(self.segments.hint("merge"), ["tree", "builder"])
            .join(
                upper_proofs.selectExpr("tree", "place AS builder", "proof").hint(
                    "merge"
                ),
                ["tree", "builder"],
            )
        )
        proof_inputs = proof_inputs.select(
            "n_leaves", "positions", "hashes", "rows", "proof"
        )
        schema = f"row {requests.schema.simpleString()}, proof {PROOF_TYPE}"
        proofs = map_records(
            proof_inputs,
            partial(_extract_proofs, level=self.level, levels=self.levels),
            schema,
        )
        return proofs.select("row.*", "proof")


def build_tiers(
    leaves: DataFrame, n_trees: int, n_leaves: int, max_tree_leaves: int, levels: int
) -> list[Tier]:
    """Build tiers over ``(tree, n_leaves, place, hash)`` leaves until every tree is reduced to a single root."""
    tiers = [Tier.build(leaves, 0, levels, n_leaves)]
    while (level := len(tiers) * levels) < height(max(1, max_tree_leaves)):
        tiers.append(
            Tier.build(
                tiers[-1].tops(),
                level,
                levels,
                n_trees + (n_leaves >> LEVEL_BITS * level),
            )
        )
    return tiers


def _partition_by_builder(nodes: DataFrame, levels: int, n_nodes: int) -> DataFrame:
    """Assign each node a ``builder`` and repartition by it. Map-side aggregation does not help when collecting."""
    spark = nodes.sparkSession
    n_partitions = min(
        max(
            get_shuffle_partitions(spark), num_chunks(n_nodes, get_rows_per_task(spark))
        ),
        num_chunks(n_nodes, FAN_OUT),
        MAX_TASKS,
    )
    return nodes.selectExpr("*", f"place DIV {FAN_OUT**levels} AS builder").repartition(
        n_partitions, "tree", "builder"
    )


def _get_builder_levels(level: int, levels: int, n_leaves: int) -> range:
    """Return the levels whose sibling groups a builder hashes into parent nodes."""
    return range(min(level, height(n_leaves)), min(level + levels, height(n_leaves)))


def _build_segments(
    batches: Iterator[pa.RecordBatch], level: int, levels: int
) -> Iterator[SizedRecord]:
    for tree, builder, n_leaves, nodes in iter_records(batches):
        builder_levels = _get_builder_levels(level, levels, n_leaves)
        indices = builder * FAN_OUT**levels + np.arange(len(nodes))
        pending_siblings = [[] for _ in builder_levels]
        log = []
        for count, (position, node) in enumerate(
            zip(log_positions(builder_levels.start, indices, n_leaves).tolist(), nodes),
            1,
        ):
            log.append((position, node))
            for offset, siblings in enumerate(pending_siblings, 1):
                siblings.append(log[-1][1])
                if len(siblings) < FAN_OUT and count < len(nodes):
                    break
                log.append(
                    (
                        position + offset,
                        hashlib.sha256("".join(siblings).encode()).hexdigest(),
                    )
                )
                siblings.clear()
        yield len(log) * HASH_CHARS, (tree, builder, n_leaves, *zip(*log))


def _extract_proofs(
    batches: Iterator[pa.RecordBatch], level: int, levels: int
) -> Iterator[SizedRecord]:
    for n_leaves, positions, hashes, rows, upper_proof in iter_records(batches):
        get_child_hashes = cache(
            partial(_read_child_hashes, dict(zip(positions, hashes)), n_leaves)
        )
        builder_levels, upper_proof = _get_builder_levels(level, levels, n_leaves), [
            (step["left"], step["right"]) for step in upper_proof
        ]
        for row in rows:
            proof, node_idx = [], row["place"]
            for child_level in builder_levels:
                node_idx, child_idx = divmod(node_idx, FAN_OUT)
                siblings = get_child_hashes(child_level, node_idx)
                proof.append(
                    (
                        siblings[: child_idx * HASH_CHARS],
                        siblings[(child_idx + 1) * HASH_CHARS :],
                    )
                )
            yield (len(proof) + len(upper_proof)) * FAN_OUT * HASH_CHARS, (
                row,
                proof + upper_proof,
            )


def _read_child_hashes(
    log: dict[int, str], n_leaves: int, level: int, parent: int
) -> str:
    """Return the concatenated hashes of a parent's children."""
    child_indices = np.arange(
        parent * FAN_OUT,
        min((parent + 1) * FAN_OUT, num_chunks(n_leaves, FAN_OUT**level)),
    )
    return "".join(
        log[position]
        for position in log_positions(level, child_indices, n_leaves).tolist()
    )
