"""Streaming the rows of a partition through a Python generator, a bounded batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastegrid.llm.texts import ROW_OVERHEAD_BYTES, map_batches

OUTPUT_BYTES = 4 << 20
INPUT_BYTES = 1 << 20

# An output row, after a rough count of its bytes.
SizedRecord = tuple[int, tuple]
RecordProducer = Callable[[Iterator[pa.RecordBatch]], Iterable[SizedRecord]]


def iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows as tuples of Python values."""
    for batch in batches:
        step = max(1, batch.num_rows * INPUT_BYTES // max(1, batch.nbytes))
        for start in range(0, batch.num_rows, step):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, step).columns)
            )


def map_records(df: DataFrame, produce: RecordProducer, schema: str) -> DataFrame:
    """Run ``produce`` over each partition's batches, and hand back its rows whenever a few megabytes are ready."""
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def as_batch(records: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(list(map(list, zip(*records))), arrow_schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready, held = [], 0
        for size, record in produce(batches):
            ready.append(record)
            held += size + ROW_OVERHEAD_BYTES
            if held >= OUTPUT_BYTES:
                yield as_batch(ready)
                ready, held = [], 0
        if ready:
            yield as_batch(ready)

    return map_batches(df, apply, struct)
