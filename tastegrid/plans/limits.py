"""Size limits for query plans. Each is a Spark config setting, and none affects exact results."""

from __future__ import annotations

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.tastegrid.broadcastBytes"
TASK_ROWS = "spark.tastegrid.taskRows"
BLOCK_VECTORS = "spark.tastegrid.blockVectors"


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 << 20)))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the approximate limit on narrow rows from one key, block or shard that a task handles at once."""
    return int(spark.conf.get(TASK_ROWS, "500000"))


def get_vectors_per_block(spark: SparkSession) -> int:
    """Return the target number of dense vectors on each side of a tile."""
    return int(spark.conf.get(BLOCK_VECTORS, "32768"))


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a stage that is compute-heavy relative to its input size."""
    return max(
        get_parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def num_chunks(total: int, size: int) -> int:
    """Return the number of chunks of at most ``size`` needed for ``total`` items, with a minimum of one."""
    return max(1, -(-total // size))
