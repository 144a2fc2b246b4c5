"""Block nested loop join of two tables, without writing replicas of either side.

A tile grid shuffles each row once per block of the other side, so its shuffle files grow quadratically with the
input. Here each block is stored once, as a single row, and a cross join only reads it. A task keeps one ``held`` block
in memory, streams a bounded run of the other side's ``passing`` blocks, and can carry state from one to the next.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastegrid.functions.arrays import row_slices
from tastegrid.plans.limits import get_parallelism, num_chunks, get_rows_per_task
from tastegrid.plans.staging import checkpoint

RunKernel = Callable[[pa.Table, Iterator[pa.Table]], Iterable[Mapping[str, Any]]]

# Maximum number of block partitions streamed through one task.
LONGEST_RUN = 128

# Spark sends a worker thousands of rows per batch, so streamed blocks are split into rows of at most this many bytes.
PIECE_BYTES = 2048
BLOCK_SCHEMA = "rows array<binary>"

# ``monotonically_increasing_id`` starts at a multiple of this value in every partition.
IDS_PER_PARTITION = 1 << 33


@dataclass(frozen=True)
class Blocks:
    """A checkpointed table with one row per block.

    The ``rows`` column holds an Arrow IPC stream split into chunks. Only the last is shorter than ``PIECE_BYTES``.
    """

    df: DataFrame
    partitions: int

    @classmethod
    def store(
        cls, df: DataFrame, block_expr: str | None, num_blocks: int, *order_by: str
    ) -> Blocks:
        """Store the rows as ``num_blocks`` sorted blocks, one per partition.

        ``block_expr`` is SQL for a row's block id. If ``None``, the existing partitions are coalesced with no shuffle.
        """
        partitioned = (
            df.coalesce(num_blocks)
            if block_expr is None
            else df.repartitionById(num_blocks, expr(f"int({block_expr})"))
        )
        return cls(
            checkpoint(
                partitioned.sortWithinPartitions(*order_by).mapInArrow(
                    _pack, BLOCK_SCHEMA
                )
            ),
            num_blocks,
        )

    @classmethod
    def single_run(cls, df: DataFrame) -> Blocks:
        """Store each batch of a bounded-size table as a block, with no shuffle. Valid only as the streamed side."""
        serialized = df.mapInArrow(
            lambda batches: chain.from_iterable(_pack(iter([b])) for b in batches),
            BLOCK_SCHEMA,
        )
        return cls(checkpoint(serialized).coalesce(1), 1)


def block_counts(
    spark: SparkSession, held_rows: int, streamed_rows: int
) -> tuple[int, int]:
    """Return block counts for two tables of narrow rows, so that each block fits in a task and all cores are used."""
    num_held = num_chunks(held_rows, get_rows_per_task(spark))
    num_streamed = num_chunks(streamed_rows, get_rows_per_task(spark))
    blocks_per_wave = get_parallelism(spark) // max(
        1, min(num_streamed, get_parallelism(spark) // num_held)
    )
    return num_chunks(num_held, blocks_per_wave) * blocks_per_wave, num_streamed


def map_blocks(
    held: Blocks, passing: Blocks, kernel: RunKernel, schema: str
) -> DataFrame:
    """Run ``kernel(held_block, streamed_blocks)``, covering each pair of ``held`` and ``passing`` blocks exactly once.

    The kernel takes an Arrow table and an iterator of Arrow tables, all non-empty, and yields batches as dicts of
    columns.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = _deserialize_blocks(batches)
        if (held_block := next(tables, None)) is not None:
            yield from (
                pa.RecordBatch.from_pydict(result, arrow_schema)
                for result in kernel(held_block, tables)
            )
        pa.default_memory_pool().release_unused()

    cores_per_block = get_parallelism(held.df.sparkSession) // held.partitions
    streamed_df = passing.df.coalesce(
        max(
            num_chunks(passing.partitions, LONGEST_RUN),
            min(passing.partitions, cores_per_block),
        )
    )
    # The join pairs up partitions. The held block is attached only to the first row of each streamed partition.
    is_first_row = f"monotonically_increasing_id() % {IDS_PER_PARTITION} = 0 AS opens"
    left = streamed_df.selectExpr("explode(rows) AS passing").selectExpr(
        "passing", is_first_row
    )
    # The other rows get an empty array, since Spark's Arrow writer is slow on long runs of null arrays.
    right = held.df.selectExpr(
        "stack(2, true, rows, false, slice(rows, 1, 0)) AS (opens, held)"
    )
    return left.join(right.hint("shuffle_replicate_nl"), "opens").mapInArrow(
        apply_kernel, spark_schema
    )


def map_to_blocks(held: Blocks, passing: Blocks, kernel: RunKernel) -> Blocks:
    """Run :func:`map_blocks`, drop rows containing nulls, and store the result like :meth:`Blocks.single_run`.

    Each batch is serialized by the task that produced it, which avoids both a shuffle and conversion to Spark rows.
    """

    def apply_and_serialize(
        held_block: pa.Table, streamed_blocks: Iterator[pa.Table]
    ) -> Iterator[dict]:
        for result in kernel(held_block, streamed_blocks):
            if (batch := pa.record_batch(result).drop_null()).num_rows:
                yield {"rows": next(_pack(iter([batch])))["rows"]}

    return Blocks(
        checkpoint(
            map_blocks(held, passing, apply_and_serialize, BLOCK_SCHEMA)
        ).coalesce(1),
        1,
    )


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, first_batch.schema) as writer:
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)
    stream = sink.getvalue()
    offsets = np.append(np.arange(0, stream.size + 1, PIECE_BYTES), stream.size)
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], stream]
    chunks = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
    yield pa.record_batch({"rows": pa.ListArray.from_arrays([0, len(chunks)], chunks)})


def _deserialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield the held block and then the streamed blocks, each as soon as its last chunk arrives."""
    stream = bytearray()
    for chunk in chain.from_iterable(map(_iter_byte_chunks, batches)):
        stream += chunk
        if len(chunk) < PIECE_BYTES:
            table = pa.ipc.open_stream(stream).read_all().combine_chunks()
            stream = bytearray()
            yield table
            # Arrow's memory pool would otherwise retain freed memory until all blocks have been streamed.
            pa.default_memory_pool().release_unused()


def _iter_byte_chunks(batch: pa.RecordBatch) -> Iterator[bytes]:
    """Yield a batch's byte chunks, copying a few at a time. The batch is not retained while the next one loads."""
    for column in (batch["held"].flatten(), batch["passing"]):
        for row_slice in row_slices(len(column), PIECE_BYTES):
            yield from column[row_slice].to_numpy(zero_copy_only=False)
