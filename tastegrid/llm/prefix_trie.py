"""Prefix trie over conversations, for planning a prefix cache or detecting templated dialogues.

When conversations are sorted by path, those sharing a prefix form a contiguous range. The bounds of each range are
found by an independent search over the longest common prefix (LCP) lengths of adjacent rows (see ``range_minima``),
which also accumulates the subtree's aggregates. There is no sequential stack-based scan and no grouping by prefix,
so a system prompt or conversation shared by a third of the rows causes no skew.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tastegrid.functions.arrays import columns, run_positions
from tastegrid.llm.dialogues import STEP_BYTES, build_conversation_paths, select_turns
from tastegrid.llm.hashing import differs_from_previous
from tastegrid.llm.range_minima import (
    FIELDS,
    LEFT,
    MINIMA,
    RIGHT,
    Gaps,
    SparseTable,
    merge_range_aggregates,
    to_range_aggregates,
)
from tastegrid.llm.records import SizedRecord, map_records, iter_records
from tastegrid.llm.texts import counts_to_offsets
from tastegrid.plans.limits import num_chunks, get_shuffle_partitions
from tastegrid.plans.ranking import with_index
from tastegrid.plans.staging import Staged, checkpoint
from tastegrid.plans.tiles import map_tiles

BLOCK_SIZE = 32_768
PREFIXES_AT_ONCE = 1 << 16

NODE_SCHEMA = """conv_id long, depth long, parent_conv_id long, first_rank long, n_convs long, n_ends long,
                 n_children long, n_leaves long, saved_bytes long"""


@dataclass(frozen=True)
class PrefixTrie:
    """The trie's ``nodes``, and its conversations as ``members (rank, conv_id, depth, fingerprint)`` in DFS order.

    A node is identified by its smallest member ``conv_id`` and represents that conversation's first ``depth``
    turns. Its parent is identified the same way. Its members are the ``n_convs`` ranks starting at ``first_rank``,
    of which the first ``n_ends`` end at the node. ``n_leaves`` and ``saved_bytes`` (the text that need not be
    reprocessed if every node is cached) cover the whole subtree, including the node itself.
    """

    nodes: DataFrame
    members: DataFrame

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, a hash of the ascending, comma-separated ids that end at each node.

        The ids are serialized in parallel, one block at a time, and then hashed incrementally.
        """
        blocks = self.members.groupBy(
            "fingerprint", expr(f"rank DIV {BLOCK_SIZE}")
        ).agg(
            expr("min(rank) AS first_rank"),
            expr("min(depth) AS depth"),
            expr(
                "array_join(CAST(sort_array(collect_list(conv_id)) AS array<string>), ',') AS ids"
            ),
        )
        blocks = blocks.select("fingerprint", "first_rank", "depth", "ids").repartition(
            "fingerprint"
        )
        schema = "first_rank long, depth long, digest string"
        digests = map_records(
            blocks.sortWithinPartitions("first_rank"), _compute_end_digests, schema
        )
        nodes = self.nodes.join(digests, ["first_rank", "depth"], "left")
        return nodes.selectExpr(
            *self.nodes.columns, "coalesce(digest, sha2('', 256)) AS ends_sha256"
        )


def build_prefix_trie(
    conversations: DataFrame,
    conv_ids: DataFrame | None = None,
    block_size: int = BLOCK_SIZE,
) -> PrefixTrie:
    """Build a trie with one node per distinct prefix of turns, compared by role and text.

    The root has depth 0 and no parent. ``conv_ids`` may list additional conversations, which have no turns and end
    at the root. Nulls, ties, duplicate rows and extra columns are handled as in :func:`select_turns`. A turn with
    empty text is an ordinary turn, and with no conversations there are no nodes. Texts of any length are hashed
    as they are read; a task holds the digests of up to ``block_size`` conversations.
    """
    if block_size < 2:
        raise ValueError("block_size must be at least 2")
    paths = build_conversation_paths(select_turns(conversations)).df
    if conv_ids is not None:
        distinct_ids = (
            conv_ids.selectExpr("bigint(conv_id) AS conv_id").dropna().distinct()
        )
        empty_paths = distinct_ids.join(paths, "conv_id", "left_anti").selectExpr(
            "conv_id", "X''", "array()"
        )
        paths = paths.union(empty_paths)
    ranked = with_index(paths, ["path", "conv_id"], "rank")
    # Aim for one block per task, but where possible keep the block count low enough to summarize in a single block.
    rows_per_partition = num_chunks(
        ranked.rows, get_shuffle_partitions(conversations.sparkSession)
    )
    gaps = _compute_gaps(
        ranked, min(block_size, max(rows_per_partition, math.isqrt(ranked.rows) + 2))
    )

    tiled_gaps = gaps.df.selectExpr(
        "rank", "conv_id", "sizes", *FIELDS, f"rank DIV {gaps.width} AS tile"
    )
    boundary_results = gaps.extend_from_borders(
        _build_boundary_searches(gaps)
    ).selectExpr("direction", *FIELDS, "owner AS tile")
    nodes = map_tiles(
        [tiled_gaps, boundary_results], gaps.blocks, _build_block_nodes, NODE_SCHEMA
    )
    return PrefixTrie(
        nodes,
        gaps.df.selectExpr(
            "rank", "conv_id", "bigint(size(sizes)) AS depth", "fingerprint"
        ),
    )


def _compute_gaps(ranked: Staged, width: int) -> Gaps:
    """Compute the gap between each conversation and its predecessor in sorted order.

    The last row of each block is replicated into the next block, so that block's first row has a predecessor.

    ``forks`` is 1 if the previous conversation ends in a leaf. At depth ``lcp`` the current one either starts a new
    child (``branches``) or terminates (``ends``). ``shared`` is the size of their common prefix in bytes.
    """
    block_expr = f"explode(array_distinct(array(rank DIV {width}, (rank + 1) DIV {width}))) AS block"
    previous_expr = (
        "lag(struct(conv_id, path)) OVER (PARTITION BY block ORDER BY rank) AS before"
    )
    step_template = f"substring({{}}, n * {STEP_BYTES} + 1, {STEP_BYTES})"
    matches_expr = f"transform(sizes, (size, n) -> {step_template.format('path')} = {step_template.format('before.path')})"
    gaps = (
        ranked.df.selectExpr("*", block_expr)
        .selectExpr("*", previous_expr)
        .where(f"block = rank DIV {width}")
        .selectExpr(
            "*",
            f"IF(rank = 0, -1, array_position({matches_expr} || array(false), false) - 1) AS lcp",
        )
        .selectExpr(
            "rank",
            "conv_id",
            "sizes",
            f"unhex(left(sha2(path, 256), {2 * STEP_BYTES})) AS fingerprint",
            "lcp",
            "least(conv_id, before.conv_id) AS lowest",
            "1L AS n",
            f"IF(lcp * {STEP_BYTES} < length(before.path), 1L, 0L) AS forks",
            "aggregate(slice(sizes, 1, int(greatest(lcp, 0))), 0L, (total, size) -> total + size) AS shared",
            "IF(size(sizes) > lcp, 1L, 0L) AS branches",
            "IF(size(sizes) = lcp, 1L, 0L) AS ends",
        )
    )
    return Gaps(checkpoint(gaps), ranked.rows, width)


def _build_boundary_searches(gaps: Gaps) -> DataFrame:
    """For each prefix spanning a block boundary, start one outward search there for each of the two blocks."""
    boundaries = gaps.df.where(f"rank % {gaps.width} = 0 AND rank > 0")
    prefixes = boundaries.selectExpr(
        f"rank DIV {gaps.width} AS edge", "explode(sequence(0, lcp)) AS lcp", "lowest"
    )
    directions_expr = (
        f"stack(2, edge, {LEFT}L, edge - 1, {RIGHT}L) AS (owner, direction)"
    )
    return prefixes.selectExpr(
        "*", directions_expr, *(f"0L AS {name}" for name in FIELDS[len(MINIMA) :])
    )


def _build_block_nodes(block: pa.Table, beyond: pa.Table) -> Iterator[dict]:
    """Yield the nodes whose first member is in ``block``. ``beyond`` holds the aggregates past its boundaries."""
    block, beyond = block.sort_by("rank"), beyond.sort_by("lcp")
    sparse_table, (directions,) = SparseTable(to_range_aggregates(block)), columns(
        beyond, "direction"
    )
    external_by_direction = {
        direction: to_range_aggregates(beyond)[:, directions == direction]
        for direction in (LEFT, RIGHT)
    }
    ranks, conv_ids, lcps = columns(block, "rank", "conv_id", "lcp")
    sizes = block["sizes"].combine_chunks()
    turn_counts = sizes.value_lengths().to_numpy()
    turn_offsets = counts_to_offsets(turn_counts)
    byte_offsets = counts_to_offsets(sizes.flatten().to_numpy())

    def search(
        row: np.ndarray, depth: np.ndarray, direction: int
    ) -> dict[str, np.ndarray]:
        initial = np.pad(
            [depth, conv_ids[row]], ((0, len(FIELDS) - len(MINIMA)), (0, 0))
        )
        aggregates, edges = sparse_table.extend(initial, row + 1, direction)
        external = external_by_direction[direction]
        boundary = 0 if direction == LEFT else block.num_rows
        crossing = np.flatnonzero((edges == boundary) & (depth < external.shape[1]))
        aggregates[:, crossing] = merge_range_aggregates(
            aggregates[:, crossing], external[:, depth[crossing]]
        )
        return dict(zip(FIELDS, aggregates))

    # A conversation's candidate prefixes start at its branch point, which is included to provide the parent id.
    counts = np.where(turn_counts > lcps, turn_counts - np.maximum(lcps, 0) + 1, 0)
    batch_starts = np.flatnonzero(
        differs_from_previous(counts_to_offsets(counts)[:-1] // PREFIXES_AT_ONCE)
    )
    for start, end in pairwise([*batch_starts, len(counts)]):
        row = np.repeat(np.arange(start, end), counts[start:end])
        depth = np.maximum(lcps[row], 0) + run_positions(counts[start:end])
        left = search(row, depth, LEFT)
        right = search(row, depth, RIGHT)
        min_conv_id = np.minimum(left["lowest"], right["lowest"])
        has_more_turns = turn_counts[row] > depth
        parent_bytes = (
            byte_offsets[turn_offsets[row] + np.maximum(depth - 1, 0)]
            - byte_offsets[turn_offsets[row]]
        )
        nodes = pa.table(
            {
                "conv_id": min_conv_id,
                "depth": depth,
                "parent_conv_id": pa.array(np.roll(min_conv_id, 1), mask=depth == 0),
                "first_rank": ranks[row],
                "n_convs": right["n"] + 1,
                "n_ends": right["ends"] + ~has_more_turns,
                "n_children": right["branches"] + has_more_turns,
                "n_leaves": right["forks"] + 1,
                "saved_bytes": right["shared"] - right["n"] * parent_bytes,
            }
        ).filter(left["n"] == 0)
        yield {name: nodes[name].combine_chunks() for name in nodes.column_names}


def _compute_end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[SizedRecord]:
    for _, blocks in groupby(iter_records(batches), itemgetter(0)):
        _, first_rank, depth, ids = next(blocks)
        digest = hashlib.sha256(ids.encode())
        for *_, ids in blocks:
            digest.update(f",{ids}".encode())
        yield 0, (first_rank, depth, digest.hexdigest())
