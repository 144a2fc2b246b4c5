"""Tree reduction of an arbitrarily large table to a fixed-size summary."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tastegrid.plans.limits import num_chunks

FAN_IN = 32


def tree_reduce(df: DataFrame, reducer: Callable[[pa.Table], pa.Table]) -> pa.Table:
    """Apply ``reducer`` to each partition, then to the partial results level by level, until one remains.

    ``reducer`` must summarize its input as a bounded number of rows with the same schema that can substitute for it.
    A task holds one summary and one Arrow batch in memory at a time. Empty input returns an empty table.
    """

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary: list[pa.RecordBatch] = []
        for batch in batches:
            if batch.num_rows:
                summary = (
                    reducer(pa.Table.from_batches([*summary, batch]))
                    .cast(batch.schema)
                    .to_batches()
                )
        yield from summary

    num_partitions = df.rdd.getNumPartitions()
    summaries = df.mapInArrow(reduce_partition, df.schema)
    while num_partitions > FAN_IN:
        num_partitions = num_chunks(num_partitions, FAN_IN)
        merged = summaries.withColumn("_source", spark_partition_id()).repartitionById(
            num_partitions, "_source"
        )
        summaries = merged.drop("_source").mapInArrow(reduce_partition, df.schema)
    collected = summaries.toArrow()
    return reducer(collected) if collected.num_rows else collected
