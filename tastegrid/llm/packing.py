"""Pack items into training sequences using hierarchical best-fit bin packing.

Items are hash-partitioned into groups of bounded size, and each group is packed with best-fit decreasing. Nearly
full bins are final. Underfull bins become the items of the next level, where bins from several groups are packed
together, until no two can be merged. Only lengths pass through the levels; the input rows are joined to their bin
assignments once at the end.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tastegrid.functions.arrays import columns
from tastegrid.plans.joins import broadcast_if_small
from tastegrid.plans.limits import num_chunks
from tastegrid.plans.staging import Staged, stage
from tastegrid.plans.tiles import block_id_expr, map_tiles

CAPACITY = 4096
MIN_GROUP_SIZE = 16
FULL_BIN_THRESHOLD = 0.998

# A bin's id is the id of its first item. ``fill`` is the bin's total length on that item's row and 0 on the others.
LEVEL_SCHEMA = "item long, bin long, offset long, fill long"


def pack_sequences(
    items: DataFrame, capacity: int = CAPACITY, group_size: int = 16_384
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within that sequence, based on its ``length``.

    Rows within a sequence are contiguous. Existing ``sequence_id`` and ``offset`` columns are replaced, and all
    others are preserved. Duplicate rows are packed separately. A length that is null, below 1 or above ``capacity``
    raises ``ValueError``. Rows of equal length are packed in input order, and ties between equally full bins go to
    the most recently updated bin. Empty input returns no rows. Each task packs about ``group_size`` items at a time.
    """
    if capacity < 1 or group_size < MIN_GROUP_SIZE:
        raise ValueError(
            f"capacity must be positive and group_size at least {MIN_GROUP_SIZE}"
        )
    # Checkpoint so that the generated row ids are stable before anything depends on them.
    unassigned = items.drop("sequence_id", "offset")
    with_ids = unassigned.selectExpr(
        "monotonically_increasing_id() AS item", "struct(*) AS row"
    )
    staged = stage(
        with_ids,
        unfit=f"count_if(row.length IS NULL OR row.length NOT BETWEEN 1 AND {capacity})",
    )
    if staged.metrics["unfit"]:
        raise ValueError(
            f"{staged.metrics['unfit']} lengths are not between 1 and {capacity}"
        )
    lengths = staged.df.selectExpr("item", "bigint(row.length) AS length")
    assignments = _pack_recursively(lengths, staged.rows, capacity, group_size)
    return staged.df.join(broadcast_if_small(assignments), "item").selectExpr(
        "row.*", "bin AS sequence_id", "offset"
    )


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, in order, to the fullest bin that fits it.

    Returns each item's bin, identified by the index of the bin's first item, and its offset within that bin.
    """
    free_sizes: list[int] = []
    bins_by_free_size: dict[int, list[int]] = {}
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    for item_idx, length in enumerate(lengths.tolist()):
        size_idx = bisect_left(free_sizes, length)
        free_size = capacity
        bin_id = item_idx
        if size_idx < len(free_sizes):
            free_size = free_sizes[size_idx]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del bins_by_free_size[free_size], free_sizes[size_idx]
        bins[item_idx], offsets[item_idx] = bin_id, capacity - free_size
        if free_size - length not in bins_by_free_size:
            insort(free_sizes, free_size - length)
        bins_by_free_size.setdefault(free_size - length, []).append(bin_id)
    return bins, offsets


def _pack_recursively(
    items: DataFrame, n_items: int, capacity: int, group_size: int, depth: int = 0
) -> Staged:
    """Pack ``(item, length)`` rows and return ``(item, bin, offset)`` after applying the merges from later levels.

    Every underfull bin with enough space for the emptiest bin is passed to the next level. Each group leaves at
    most one bin half empty, and that bin only stays unmerged if few bins can fit it, so the levels shrink quickly.
    """
    n_groups = num_chunks(n_items, group_size)
    is_underfull = f"fill > 0 AND fill < {FULL_BIN_THRESHOLD * capacity}"
    grouped = items.selectExpr(
        "*", f"{block_id_expr(f'item, {depth}', n_groups)} AS tile"
    )
    packed = map_tiles(
        [grouped], n_groups, partial(_pack_group, capacity=capacity), LEVEL_SCHEMA
    )
    level = stage(
        packed, emptiest=f"nvl(min(IF({is_underfull}, fill, NULL)), {capacity})"
    )
    if n_groups == 1 or 2 * level.metrics["emptiest"] > capacity:
        return level.select("item", "bin", "offset")
    mergeable = level.df.where(
        f"{is_underfull} AND fill <= {capacity - level.metrics['emptiest']}"
    )
    next_items = mergeable.selectExpr("bin AS item", "fill AS length")
    next_level = _pack_recursively(
        next_items, next_items.count(), capacity, group_size, depth + 1
    )
    joined = level.df.join(
        broadcast_if_small(
            next_level.select("item AS bin", "bin AS merged", "offset AS shift")
        ),
        "bin",
        "left",
    )
    return stage(
        joined.selectExpr(
            "item",
            "coalesce(merged, bin) AS bin",
            "offset + coalesce(shift, 0) AS offset",
        )
    )


def _pack_group(group: pa.Table, capacity: int) -> Iterator[dict]:
    item_ids, lengths = columns(
        group.sort_by([("length", "descending"), ("item", "ascending")]),
        "item",
        "length",
    )
    bins, offsets = best_fit(lengths, capacity)
    bin_lengths = np.bincount(bins, lengths, len(item_ids)).astype(np.int64)
    yield {
        "item": item_ids,
        "bin": item_ids[bins],
        "offset": offsets,
        "fill": bin_lengths,
    }
