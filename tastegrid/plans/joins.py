"""Skew-safe joins that stay balanced when one key accounts for a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, pmod, xxhash64

from tastegrid.plans.limits import (
    get_broadcast_threshold,
    get_parallelism,
    num_chunks,
    get_rows_per_task,
)
from tastegrid.plans.staging import Staged, stage

# Any key outside the 10,000 most frequent accounts for under 0.01% of the rows.
MAX_HOT_KEYS = 10_000

# Number of hash buckets in which rows are counted to detect key skew.
SKEW_SLOTS = 1024

Selection = DataFrame | Column | str | None


def fits_broadcast(table: Staged) -> bool:
    """Return whether the table's measured size is within the broadcast threshold."""
    return table.size <= get_broadcast_threshold(table.df.sparkSession)


def broadcast_if_small(table: Staged) -> DataFrame:
    """Return the table, with a broadcast hint if it is small enough. Intended for joins without key skew."""
    return broadcast(table.df) if fits_broadcast(table) else table.df


def find_hot_keys(fact_df: DataFrame, key: str) -> DataFrame:
    """Return up to ``MAX_HOT_KEYS`` keys (including null) with too many rows for one task, and their salt counts."""
    return find_hot_keys_from_counts(fact_df.groupBy(expr(key)).count())


def find_hot_keys_from_counts(key_counts: DataFrame) -> DataFrame:
    """Like :func:`find_hot_keys`, but from a table of keys and the number of rows a task must process for each."""
    rows_per_task = get_rows_per_task(key_counts.sparkSession)
    hot_counts = key_counts.toDF("_hot_key", "count").where(f"count > {rows_per_task}")
    top_keys = hot_counts.orderBy(desc("count"), "_hot_key").limit(MAX_HOT_KEYS)
    return top_keys.selectExpr("_hot_key", f"count DIV {rows_per_task} + 1 AS _salts")


def repartition_for_aggregation(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key for a high-cardinality aggregation, scaling the partition count with the row count.

    This bounds the size of the aggregation's hash tables. Small tables are returned unchanged, as are tables where a
    hot key could overload a task: those need map-side partial aggregation, whose hash tables spill when full.
    """
    spark = df.sparkSession
    bucket_counts = df.groupBy(pmod(xxhash64(*keys), SKEW_SLOTS)).count()
    num_rows, max_bucket_rows = bucket_counts.selectExpr(
        "nvl(sum(count), 0)", "nvl(max(count), 0)"
    ).first()
    num_tasks = num_chunks(num_rows, get_rows_per_task(spark))
    is_balanced = max_bucket_rows <= num_rows / SKEW_SLOTS + get_rows_per_task(spark)
    return (
        df.repartition(num_tasks, *keys)
        if is_balanced and num_tasks > get_parallelism(spark)
        else df
    )


def lookup(
    fact_df: DataFrame,
    table: Staged,
    key: str,
    how: str = "inner",
    hot_keys: DataFrame | None = None,
    num_tasks: int = 0,
) -> DataFrame:
    """Join a possibly skewed ``fact_df`` to a lookup table with few rows per key (inner, left, semi or anti).

    A small lookup table is broadcast. Otherwise hot keys are salted, and only their lookup rows are replicated
    across the salts. Pass ``hot_keys`` if the result of :func:`find_hot_keys` is known or can be derived more cheaply.
    Spark sizes a shuffle join by its input, so set ``num_tasks`` when the join outputs many more rows than it reads.
    """
    if fits_broadcast(table):
        return fact_df.join(broadcast(table.df), key, how)
    hot_keys = find_hot_keys(fact_df, key) if hot_keys is None else hot_keys
    salted, replicated = add_salt(fact_df, key, hot_keys), replicate_across_salts(
        table.df, key, hot_keys
    )
    if not num_tasks:
        return salted.join(replicated, [key, "_salt"], how).drop("_salt")
    # Assign a key's salts to tasks round-robin, since hashing them would cause collisions. Both sides must
    # hash the key as the common type that the join compares.
    key_type = salted.select(key).union(replicated.select(key)).schema[0].dataType
    task_id = pmod(F.hash(col(key).cast(key_type)) + col("_salt"), num_tasks).cast(
        "int"
    )
    salted, replicated = (
        side.withColumn("_task", task_id).repartitionById(num_tasks, "_task")
        for side in (salted, replicated)
    )
    return salted.join(replicated, [key, "_salt", "_task"], how).drop("_salt", "_task")


def add_salt(fact_df: DataFrame, key: str, hot_keys: DataFrame) -> DataFrame:
    """Assign each row a ``_salt`` for its key. The hash includes the partition id to spread duplicate rows too."""
    return _with_salt_column(
        fact_df,
        key,
        hot_keys,
        "nvl2(_salts, pmod(xxhash64(spark_partition_id(), *), _salts), 0)",
    )


def replicate_across_salts(df: DataFrame, key: str, hot_keys: DataFrame) -> DataFrame:
    """Replicate each row once per ``_salt`` value of its key."""
    return _with_salt_column(
        df, key, hot_keys, "explode(sequence(0L, nvl(_salts, 1) - 1))"
    )


def lookup_each(
    fact_df: DataFrame, tables: Sequence[Staged], how: str = "inner"
) -> DataFrame:
    """Apply :func:`lookup` to each table, with its first column as join key. Hot keys are counted before any join."""
    joined = fact_df
    for table in tables:
        key = table.df.columns[0]
        joined = lookup(
            joined,
            table,
            key,
            how,
            None if fits_broadcast(table) else find_hot_keys(fact_df, key),
        )
    return joined


def filter_by_selection(df: DataFrame, selection: Selection, key: str) -> DataFrame:
    """Filter rows by a condition, or by a semi join to a DataFrame on ``key``. ``None`` keeps all rows."""
    if isinstance(selection, DataFrame):
        return lookup(df, stage(selection.select(key).distinct()), key, "left_semi")
    return df if selection is None else df.where(selection)


def _with_salt_column(
    df: DataFrame, key: str, hot_keys: DataFrame, salt_expr: str
) -> DataFrame:
    with_salts = df.join(broadcast(hot_keys), expr(f"{key} <=> _hot_key"), "left")
    return with_salts.selectExpr(*df.columns, f"{salt_expr} AS _salt")
