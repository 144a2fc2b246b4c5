"""Tiled pairwise computation over rows.

Rows are hash-partitioned by id into blocks of bounded size, and a tile is a pair of blocks. A task receives the two
blocks rather than the row pairs, and reduces them locally. Hashing by id spreads duplicates like any other rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from tastegrid.plans.blocks import Blocks, map_blocks
from tastegrid.plans.limits import get_parallelism, num_chunks, get_shuffle_partitions

Kernel = Callable[..., Iterable[Mapping[str, Any]]]

# Above this replication factor, replicating the rows needs more tasks than reading them did.
HIGH_REPLICATION_THRESHOLD = 16

MAX_TILES_PER_TASK = 64
MAX_TASKS = 200_000


def block_id_expr(key: str, num_blocks: int | str) -> str:
    """Build a SQL expression that hashes a key to its block id."""
    return f"pmod(xxhash64({key}), {num_blocks})"


def replicate_across_blocks(
    df: DataFrame, key: str, num_blocks: int, num_blocks_expr: str | None = None
) -> DataFrame:
    """Replicate each row to every ``_block`` of the other side. ``num_blocks_expr`` is SQL for a lower per-row count."""
    if num_blocks > HIGH_REPLICATION_THRESHOLD:
        df = df.repartition(
            get_shuffle_partitions(df.sparkSession), expr(f"xxhash64({key})")
        )
    return df.selectExpr(
        "*", f"explode(sequence(0L, {num_blocks_expr or num_blocks} - 1)) AS _block"
    )


def map_tiles(
    inputs: Sequence[DataFrame], num_tiles: int, kernel: Kernel, schema: str
) -> DataFrame:
    """Group the input rows by ``tile`` in a single shuffle, and run ``kernel`` on each group.

    The kernel takes one Arrow table per input and yields batches as dicts of columns; missing columns are null.
    Tiles are compute-heavy for their size, so they are spread evenly over partitions that AQE cannot coalesce.
    """
    spark = inputs[0].sparkSession
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    input_columns = [df.columns for df in inputs]

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in kernel(*_split_by_input(batches, input_columns)):
            null_columns = dict.fromkeys(
                arrow_schema.names, pa.nulls(len(next(iter(result.values()))))
            )
            yield pa.RecordBatch.from_pydict({**null_columns, **result}, arrow_schema)
        # Workers are reused, and Arrow would otherwise retain the largest tile's memory for the worker's lifetime.
        pa.default_memory_pool().release_unused()

    num_tasks = max(
        min(num_tiles, get_shuffle_partitions(spark)),
        min(num_chunks(num_tiles, MAX_TILES_PER_TASK), MAX_TASKS),
    )
    partitioned = (
        _union_inputs(inputs)
        .selectExpr("*", f"int(tile % {num_tasks}) AS _task")
        .repartitionById(num_tasks, "_task")
    )
    return partitioned.groupBy("_task", "tile").applyInArrow(apply_kernel, spark_schema)


def _union_inputs(inputs: Sequence[DataFrame]) -> DataFrame:
    """Union all inputs, tagging each row with its source index in ``_input``.

    Missing array columns are filled with empty arrays instead of nulls. Spark's Arrow writer rescans an entire run of
    null arrays for every additional row, which can cost more than the kernel.
    """
    array_cols = {
        column.name
        for df in inputs
        for column in df.schema
        if isinstance(column.dataType, ArrayType)
    }
    tagged = [
        df.selectExpr(
            "*",
            f"{n}Y AS _input",
            *(f"array() AS {name}" for name in sorted(array_cols - set(df.columns))),
        )
        for n, df in enumerate(inputs)
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)


def _split_by_input(
    batches: Iterator[pa.RecordBatch], input_columns: Sequence[Sequence[str]]
) -> list[pa.Table]:
    """Return one Arrow table per input. Batches are split as they arrive, so only one copy of a tile is in memory."""
    split_batches = [
        [
            batch.select(names).filter(batch["_input"].to_numpy() == n)
            for n, names in enumerate(input_columns)
        ]
        for batch in batches
    ]
    return [
        pa.Table.from_batches(input_batches) for input_batches in zip(*split_batches)
    ]


@dataclass(frozen=True)
class TileGrid:
    """A grid with one tile for each pair of blocks from a left and a right table."""

    left_blocks: int
    right_blocks: int

    @classmethod
    def covering(
        cls, spark: SparkSession, left_rows: int, right_rows: int, rows_per_block: int
    ) -> TileGrid:
        """Build a grid of blocks up to about ``rows_per_block``. Small grids are split further to use all cores."""
        left_blocks = num_chunks(left_rows, rows_per_block)
        right_blocks = num_chunks(right_rows, rows_per_block)
        parallelism = get_parallelism(spark)
        while left_blocks * right_blocks < 0.9 * parallelism * num_chunks(
            left_blocks * right_blocks, parallelism
        ):
            if left_rows / left_blocks >= right_rows / right_blocks:
                left_blocks += 1
            else:
                right_blocks += 1
        return cls(left_blocks, right_blocks)

    @property
    def tiles(self) -> int:
        return self.left_blocks * self.right_blocks

    def left_block(self, key: str) -> str:
        return block_id_expr(key, self.left_blocks)

    def right_block(self, key: str) -> str:
        return block_id_expr(key, self.right_blocks)

    def tile(self, left_block: str, right_block: str) -> str:
        return f"{left_block} * {self.right_blocks} + {right_block} AS tile"

    def spread_left(self, df: DataFrame, key: str) -> DataFrame:
        """Replicate each left row to all tiles of its block."""
        replicated = replicate_across_blocks(df, key, self.right_blocks)
        return replicated.selectExpr(
            *df.columns, self.tile(self.left_block(key), "_block")
        )

    def spread_right(self, df: DataFrame, key: str) -> DataFrame:
        """Replicate each right row to all tiles of its block."""
        replicated = replicate_across_blocks(df, key, self.left_blocks)
        return replicated.selectExpr(
            *df.columns, self.tile("_block", self.right_block(key))
        )


def map_triangle(
    df: DataFrame, num_rows: int, rows_per_block: int, kernel: Kernel, schema: str
) -> DataFrame:
    """Run ``kernel(a, b)`` on the tiles of a self-join, covering each unordered pair of rows exactly once.

    On the diagonal, where a block is paired with itself, ``a`` and ``b`` are the same object. Each block is stored once
    and read by all its tiles, so intermediate files grow linearly with the input. The kernel must yield every column.
    """

    def apply_kernel(
        held_block: pa.Table, streamed_blocks: Iterator[pa.Table]
    ) -> Iterator[Mapping[str, Any]]:
        held_id = held_block["_block"][0].as_py()
        for block in streamed_blocks:
            streamed_id = block["_block"][0].as_py()
            if held_id == streamed_id:
                yield from kernel(held_block, held_block)
            # Each block pair occurs twice. Choose which side processes it by parity, to balance the load.
            elif (held_id < streamed_id) == (held_id + streamed_id) % 2:
                yield from kernel(held_block, block)

    num_blocks = _num_triangle_blocks(df.sparkSession, num_rows, rows_per_block)
    blocks = Blocks.store(
        df.selectExpr("*", f"int({block_id_expr('id', num_blocks)}) AS _block"),
        "_block",
        num_blocks,
        "id",
    )
    return map_blocks(blocks, blocks, apply_kernel, schema)


def _num_triangle_blocks(
    spark: SparkSession, num_rows: int, rows_per_block: int
) -> int:
    """Return a block count that caps blocks at about ``rows_per_block`` and keeps cores busy in the last task wave."""
    parallelism = get_parallelism(spark)
    min_blocks = max(
        num_chunks(num_rows, rows_per_block), math.isqrt(2 * parallelism - 1)
    )
    blocks_per_wave = parallelism // max(1, parallelism // min_blocks)
    return num_chunks(min_blocks, blocks_per_wave) * blocks_per_wave
