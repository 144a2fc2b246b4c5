"""Multi-index hash tables partitioned by substring value, so a query is routed only to the cells it probes.

A code is split into four 16-bit substrings, with one table for each. A *cell* is the partition of a table whose
substrings share the same low bits. Each vector belongs to one cell per table, and each query is joined to the cells
containing a value within that table's share of the radius. A skewed cell, such as one with many duplicates, is split
into blocks on both sides of the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tastegrid.functions.arrays import row_slices, run_positions
from tastegrid.llm.hamming import BITS, hamming_distance
from tastegrid.llm.hashing import differs_from_previous
from tastegrid.plans.joins import broadcast_if_small
from tastegrid.plans.staging import stage
from tastegrid.plans.tiles import Kernel, block_id_expr, map_tiles

TABLES = 4
WIDTH = BITS // TABLES

# A prime larger than the cell and task counts, so that the tiles of one cell go to different tasks.
TILE_STRIDE = 262_147

ENTRY_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class ProbeCells:
    """Cells keyed by the low ``bits`` of a substring, for a search within ``radius``, in blocks of ``block_rows``."""

    bits: int
    radius: int
    block_rows: int

    @classmethod
    def for_rows(cls, n_rows: int, radius: int, block_rows: int) -> ProbeCells:
        """Choose the number of cells so that an average cell fits in one block."""
        return cls(min(WIDTH, (n_rows // block_rows).bit_length()), radius, block_rows)

    @property
    def coverage(self) -> float:
        """Expected index entries in a query's cells per indexed vector, assuming uniformly distributed codes."""
        return sum(len(self._flips(table, self.bits)) for table in range(TABLES)) / (
            1 << self.bits
        )

    def meet(
        self, queries: DataFrame, vectors: DataFrame, kernel: Kernel, schema: str
    ) -> DataFrame:
        """Run ``kernel(queries, vectors)`` on each ``cell`` present on both sides. Both need ``id`` and ``code``."""
        n_cells = 1 << self.bits
        cell_exprs = [
            f"{table * n_cells} + pmod(shiftright(code, {table * WIDTH}), {n_cells})"
            for table in range(TABLES)
        ]
        probe_exprs = [
            f"transform(array({', '.join(map(str, self._flips(table, self.bits)))}), flip -> flip ^ ({cell_exprs[table]}))"
            for table in range(min(TABLES, self.radius + 1))
        ]
        probes = queries.selectExpr(
            "*", f"explode(concat({', '.join(probe_exprs)})) AS cell"
        )
        index_entries = vectors.selectExpr(
            "*", f"explode(array({', '.join(cell_exprs)})) AS cell"
        )

        def count_blocks(df: DataFrame, count_col: str) -> DataFrame:
            return df.groupBy("cell").agg(
                expr(f"ceil(count(1) / {self.block_rows}) AS {count_col}")
            )

        block_counts = count_blocks(probes, "n_asking").join(
            count_blocks(index_entries, "n_held"), "cell"
        )
        block_counts = stage(block_counts, tiles="nvl(sum(n_asking * n_held), 1)")

        def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
            block_exprs = (
                f"{block_id_expr('id', f'n_{side}')} AS {side}",
                f"explode(sequence(0L, n_{other_side} - 1)) AS {other_side}",
            )
            replicated = df.join(broadcast_if_small(block_counts), "cell").selectExpr(
                "*", *block_exprs
            )
            return replicated.selectExpr(
                *df.columns, f"(asking * n_held + held) * {TILE_STRIDE} + cell AS tile"
            )

        inputs = [
            assign_tiles(probes, "asking", "held"),
            assign_tiles(index_entries, "held", "asking"),
        ]
        return map_tiles(inputs, block_counts.metrics["tiles"], kernel, schema)

    def entries(
        self, cell: int, queries: np.ndarray, codes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the query and code indices of every probed entry, in batches that never split a query."""
        table = cell >> self.bits
        code_keys = _extract_substrings(codes, table)
        query_keys = _extract_substrings(queries, table)
        # The cell fixes the low bits. Bits flipped to match them reduce the distance budget for the remaining bits.
        low_flips = (query_keys ^ cell) & (1 << self.bits) - 1
        order = np.argsort(code_keys, kind="stable")
        high_flips = self._flips(table, WIDTH - self.bits) << self.bits
        bucket_sizes = np.bincount(
            code_keys >> self.bits, minlength=1 << WIDTH - self.bits
        )
        bucket_starts = np.cumsum(bucket_sizes) - bucket_sizes
        for query_slice in row_slices(len(queries), len(high_flips)):
            flip_masks = low_flips[query_slice, None] | high_flips
            buckets = (query_keys[query_slice, None] ^ flip_masks) >> self.bits
            counts = bucket_sizes[buckets] * (
                np.bitwise_count(flip_masks) < self._share(table)
            )
            totals = counts.sum(axis=1)
            for start, end in pairwise(
                [
                    *np.flatnonzero(
                        differs_from_previous(np.cumsum(totals) // ENTRY_BATCH_SIZE)
                    ),
                    len(totals),
                ]
            ):
                lengths = counts[start:end].ravel()
                code_indices = order[
                    np.repeat(bucket_starts[buckets[start:end].ravel()], lengths)
                    + run_positions(lengths)
                ]
                yield np.repeat(
                    query_slice.start + np.arange(start, end), totals[start:end]
                ), code_indices

    def within(
        self, cell: int, queries: np.ndarray, codes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the :meth:`entries` within the radius, deduplicated by skipping pairs that an earlier table finds."""
        for query_indices, code_indices in self.entries(cell, queries, codes):
            differences = queries[query_indices] ^ codes[code_indices]
            keep_mask = hamming_distance(differences, 0) <= self.radius
            for earlier_table in range(cell >> self.bits):
                keep_mask &= np.bitwise_count(
                    _extract_substrings(differences, earlier_table)
                ) >= self._share(earlier_table)
            yield query_indices[keep_mask], code_indices[keep_mask]

    def _share(self, table: int) -> int:
        """Return the table's exclusive Hamming distance threshold.

        The thresholds sum to ``radius + 1``, so any code within the radius is below the threshold in some table.
        """
        return (self.radius + TABLES - table) // TABLES

    def _flips(self, table: int, bits: int) -> np.ndarray:
        return np.flatnonzero(
            np.bitwise_count(np.arange(1 << bits, dtype=np.uint16)) < self._share(table)
        )


def _extract_substrings(codes: np.ndarray, table: int) -> np.ndarray:
    return codes >> table * WIDTH & (1 << WIDTH) - 1
