"""Tests that worker memory stays bounded while streaming blocks."""

import numpy as np
import pyarrow as pa

from tastegrid.plans import blocks
from tests.resources import measure_peak_memory


def test_map_blocks_streams_large_input_in_bounded_batches(spark, monkeypatch):
    resident = blocks.Blocks.store(
        spark.range(1), "id", spark.sparkContext.defaultParallelism, "id"
    )
    streamed = blocks.Blocks.store(
        spark.range(6000).selectExpr("id", "repeat('x', 10000) AS text"),
        "id % 6",
        6,
        "id",
    )
    map_in_arrow = type(resident.df).mapInArrow

    def map_with_size_check(df, func, schema):
        def check_batch_size(batch: pa.RecordBatch):
            if batch.nbytes > 25_000_000:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            return batch

        return map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(type(resident.df), "mapInArrow", map_with_size_check)
    result_df = blocks.map_blocks(
        resident,
        streamed,
        lambda _, stream: ({"id": block["id"].to_numpy()} for block in stream),
        "id long",
    )
    np.testing.assert_array_equal(np.sort(result_df.toArrow()["id"]), np.arange(6000))


def test_blocks_deserialize_across_chunk_and_batch_boundaries(monkeypatch):
    tables = [
        pa.table({"id": np.arange(n), "weight": np.sin(np.arange(n))})
        for n in (3, 1, 500)
    ]
    # An Arrow stream is a multiple of 8 bytes long, so a chunk size of 8 always leaves the last chunk empty.
    for chunk_size in (8, 100, 1 << 20):
        monkeypatch.setattr(blocks, "PIECE_BYTES", chunk_size)
        resident, *streamed = (
            next(blocks._pack(iter(table.to_batches())))["rows"][0].as_py()
            for table in tables
        )
        streamed_chunks = sum(streamed, [])
        serialized = pa.table(
            {
                "held": [resident] + [[]] * (len(streamed_chunks) - 1),
                "passing": streamed_chunks,
            }
        )
        assert (
            list(blocks._deserialize_blocks(iter(serialized.to_batches(7)))) == tables
        )


def test_deserialization_buffers_one_batch_without_copying():
    block = next(blocks._pack(iter([pa.record_batch({"id": np.arange(100_000)})])))[
        "rows"
    ].flatten()
    empty_lists = pa.array([[]] * 25 * len(block), pa.list_(pa.binary()))
    allocated_bytes = []

    def generate_batches():
        for _ in range(3):
            allocated_bytes.append(pa.total_allocated_bytes())
            yield pa.record_batch(
                {"held": empty_lists, "passing": pa.concat_arrays([block] * 25)}
            )

    assert (
        measure_peak_memory(blocks._deserialize_blocks(generate_batches()))
        < 1.25 * 25 * block.nbytes
    )
    assert np.ptp(allocated_bytes) < 3 * block.nbytes
    assert [
        table.num_rows for table in blocks._deserialize_blocks(generate_batches())
    ] == [100_000] * 75
