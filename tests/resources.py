"""Helpers for measuring disk and memory usage in tests."""

import tracemalloc
from pathlib import Path

import pyarrow as pa

from tastegrid.plans.staging import get_staging_dir


def session_with_limits(spark, limits):
    """Create a session with the given config overrides and automatic broadcast joins disabled."""
    session = spark.newSession()
    for key, value in {"spark.sql.autoBroadcastJoinThreshold": -1, **limits}.items():
        session.conf.set(key, str(value))
    return session


def get_shuffle_file_sizes(spark) -> dict[Path, int]:
    """Return the size in bytes of each shuffle file that a local session has on disk."""
    sizes = {}
    for local_dir in (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    ):
        for file in Path(local_dir.getPath()).glob("*/shuffle_*.data"):
            try:
                sizes[file] = file.stat().st_size
            except FileNotFoundError:
                continue
    return sizes


def measure_shuffle_bytes(spark, action):
    """Run an action and return its result and the total bytes of new shuffle files still on disk."""
    existing_files = get_shuffle_file_sizes(spark)
    result = action()
    return result, sum(
        size
        for file, size in get_shuffle_file_sizes(spark).items()
        if file not in existing_files
    )


def list_checkpoints(spark) -> set[Path]:
    return set(Path(get_staging_dir(spark).removeprefix("file:")).glob("rdd-*"))


def measure_peak_memory(batches) -> int:
    """Consume a generator and return peak NumPy plus peak Arrow bytes. Arrow is sampled only at each yield."""
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        return (
            max(pa.total_allocated_bytes() - baseline_bytes for _ in batches)
            + tracemalloc.get_traced_memory()[1]
        )
    finally:
        tracemalloc.stop()
