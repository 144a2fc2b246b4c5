"""Find the range of sorted conversations that share a prefix, using binary search over range minima.

A *gap* lies between two adjacent conversations in sorted order, and its ``lcp`` is the length of their longest
common prefix in turns. A prefix of ``d`` turns extends over the surrounding gaps while their minimum is at least
``d``. A sparse table stores that minimum for every range of ``2^k`` gaps (Bender and Farach-Colton, 2000), so a
search takes one step per power of two, and searches are independent. Each range also stores sums, which the search
accumulates as it advances.

Each task holds the sparse table for one block of gaps. A search that crosses a block boundary continues in the
table of per-block minima, which is itself split into blocks, and then descends into the block where it stops.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, min_by

from tastegrid.functions.arrays import columns
from tastegrid.plans.limits import num_chunks
from tastegrid.plans.staging import checkpoint
from tastegrid.plans.tiles import map_tiles

# Aggregates for a range of gaps: two minima, three sums, and two sums over only the gaps with the minimum ``lcp``.
MINIMA = ("lcp", "lowest")
SUMS = ("n", "forks", "shared")
SUMS_AT_MINIMUM = ("branches", "ends")
FIELDS = (*MINIMA, *SUMS, *SUMS_AT_MINIMUM)

LEFT, RIGHT = -1, 1

# A search is positioned before the gap at index ``edge`` and holds the aggregates of the range it has covered. Its
# ``lcp`` is initialized to the prefix depth and never changes, since it only crosses gaps at least that deep.
SEARCH_COLUMNS = ("owner", "direction", "edge", *FIELDS)


def to_range_aggregates(table: pa.Table) -> np.ndarray:
    """Convert a table to a matrix with one row per field in ``FIELDS`` and one column per range."""
    return np.stack(columns(table, *FIELDS)).astype(np.int64)


def merge_range_aggregates(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the aggregates of corresponding ranges in ``a`` and ``b``."""
    merged = a + b
    at_minimum = slice(-len(SUMS_AT_MINIMUM), None)
    merged[: len(MINIMA)] = np.minimum(a[: len(MINIMA)], b[: len(MINIMA)])
    merged[at_minimum] = a[at_minimum] * (a[0] == merged[0]) + b[at_minimum] * (
        b[0] == merged[0]
    )
    return merged


class SparseTable:
    """Precomputed aggregates for every range in a block whose length is a power of two."""

    def __init__(self, gaps: np.ndarray) -> None:
        self._levels = {1: gaps}
        while 2 * (length := max(self._levels)) <= gaps.shape[1]:
            self._levels[2 * length] = merge_range_aggregates(
                self._levels[length][:, :-length], self._levels[length][:, length:]
            )

    def extend(
        self, aggregates: np.ndarray, edges: np.ndarray, direction: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance searches as far as possible within this block and return their updated aggregates and edges."""
        aggregates = aggregates.copy()
        edges = edges.copy()
        for length, level in reversed(self._levels.items()):
            starts = edges - length if direction == LEFT else edges
            active = np.flatnonzero((starts >= 0) & (starts < level.shape[1]))
            active = active[level[0, starts[active]] >= aggregates[0, active]]
            aggregates[:, active] = merge_range_aggregates(
                aggregates[:, active], level[:, starts[active]]
            )
            edges[active] += direction * length
        return aggregates, edges


@dataclass(frozen=True)
class Gaps:
    """A table of ``count`` range aggregates, indexed by zero-based ``rank``, in blocks of ``width`` rows."""

    df: DataFrame
    count: int
    width: int

    @property
    def blocks(self) -> int:
        return num_chunks(self.count, self.width)

    def extend_from_borders(self, searches: DataFrame) -> DataFrame:
        """Complete searches whose ``edge`` is a block index: cross whole blocks, then search within the final one."""
        block_results = self._of_blocks()._extend(searches)
        return self._within_blocks(
            block_results.withColumn(
                "edge", expr(f"least(edge * {self.width}, {self.count})")
            )
        )

    def _extend(self, searches: DataFrame) -> DataFrame:
        if self.blocks == 1:
            return self._within_blocks(searches)
        advanced = checkpoint(self._within_blocks(searches))
        at_boundary = f"edge % {self.width} = 0"
        pending = advanced.where(at_boundary).withColumn(
            "edge", expr(f"edge DIV {self.width}")
        )
        return advanced.where(f"NOT {at_boundary}").unionByName(
            self.extend_from_borders(pending)
        )

    def _within_blocks(self, searches: DataFrame) -> DataFrame:
        next_gap = f"greatest(least(edge + least(direction, 0), {self.count - 1}), 0)"
        inputs = [
            searches.selectExpr(
                *SEARCH_COLUMNS, f"{next_gap} DIV {self.width} AS tile"
            ),
            self.df.selectExpr("rank", *FIELDS, f"rank DIV {self.width} AS tile"),
        ]
        return map_tiles(
            inputs,
            self.blocks,
            _search_block,
            ", ".join(f"{name} long" for name in SEARCH_COLUMNS),
        )

    def _of_blocks(self) -> Gaps:
        """Aggregate each block into a single range."""
        sums = [F.sum(name).alias(name) for name in (*SUMS, *SUMS_AT_MINIMUM)]
        minima = [F.min(name).alias(name) for name in MINIMA]
        by_lcp = self.df.groupBy(expr(f"rank DIV {self.width} AS rank"), "lcp").agg(
            *minima[1:], *sums
        )
        at_minimum = [min_by(name, "lcp").alias(name) for name in SUMS_AT_MINIMUM]
        blocks = by_lcp.groupBy("rank").agg(*minima, *sums[: len(SUMS)], *at_minimum)
        return Gaps(checkpoint(blocks), self.blocks, self.width)


def _search_block(searches: pa.Table, gaps: pa.Table) -> Iterator[dict]:
    if not searches.num_rows:
        return
    gaps = gaps.sort_by("rank")
    sparse_table = SparseTable(to_range_aggregates(gaps))
    first_rank = gaps["rank"][0].as_py()
    owners, directions, edges = columns(searches, "owner", "direction", "edge")
    for direction in np.unique(directions):
        mask = directions == direction
        aggregates, new_edges = sparse_table.extend(
            to_range_aggregates(searches)[:, mask], edges[mask] - first_rank, direction
        )
        yield dict(
            zip(
                SEARCH_COLUMNS,
                [owners[mask], directions[mask], new_edges + first_rank, *aggregates],
            )
        )
