"""Top-N ranking and consecutive row numbering, without sorting an entire table or group in one task."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import expr, row_number, spark_partition_id

from tastegrid.plans.limits import get_rows_per_task
from tastegrid.plans.staging import Staged, create_small_table, stage

WINDOW_GROUP_LIMIT_KEY = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_n(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based ``rank``.

    Spark limits each group to ``n`` rows per partition before the shuffle, so no task receives a huge group in full.
    If ``n`` exceeds the session's window group limit threshold, a shuffle by group and partition does this instead.
    """

    def rank_and_limit(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        return input_df.withColumn("rank", row_number().over(window)).where(
            f"rank <= {n}"
        )

    if n > int(df.sparkSession.conf.get(WINDOW_GROUP_LIMIT_KEY)):
        df = rank_and_limit(
            df.withColumn("_source", spark_partition_id()), *group_cols, "_source"
        ).drop("_source")
    return rank_and_limit(df, *group_cols)


def with_index(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> Staged:
    """Add a global 0-based row index in the given order, using a range sort and per-partition offsets."""
    staged = stage(
        df.orderBy(*order_by).selectExpr(
            "*",
            "CAST(spark_partition_id() AS BIGINT) AS _run",
            "monotonically_increasing_id() AS _ordinal",
        )
    )
    return replace(
        staged,
        df=add_row_numbers_by_run(
            staged.df, sorted(measure_runs(staged.df)), output_col
        ),
    )


def measure_runs(df: DataFrame) -> list[Row]:
    """Collect the first ordinal and row count of each ``_run`` of consecutive ``_ordinal`` values.

    A run is a partition or a file split, so the result size is bounded by the number of tasks in a stage.
    """
    return df.groupBy("_run").agg(expr("min(_ordinal)"), expr("count(1)")).collect()


def add_row_numbers_by_run(
    df: DataFrame, runs: Iterable[Row], output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers from ``start``, following the order of ``runs``."""
    offsets = []
    for run_id, first_ordinal, num_rows in runs:
        offsets.append((run_id, start - first_ordinal))
        start += num_rows
    with_offsets = df.join(
        create_small_table(df.sparkSession, offsets, "_run long, _shift long"), "_run"
    )
    return with_offsets.selectExpr(
        "* EXCEPT (_run, _ordinal, _shift)", f"_ordinal + _shift AS {output_col}"
    )


def with_position(df: DataFrame, group_col: str, index: str, span: int) -> DataFrame:
    """Number each group's rows in order of ``index``, which must be below ``span`` and unique within the group.

    Adds a 0-based ``position``, the ``previous`` index (-1 for the first row) and ``group_size``. If a group could
    be too large for one task, each index range is numbered separately and offset by the earlier ranges' row count.
    """
    range_size = get_rows_per_task(df.sparkSession)
    if span <= range_size:
        return df.selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {group_col} ORDER BY {index}) - 1L AS position",
            f"lag({index}, 1, -1) OVER (PARTITION BY {group_col} ORDER BY {index}) AS previous",
            f"count(1) OVER (PARTITION BY {group_col}) AS group_size",
        )
    with_range = df.selectExpr("*", f"{index} DIV {range_size} AS _range")
    group_window = f"OVER (PARTITION BY {group_col} ORDER BY _range)"
    range_window = f"OVER (PARTITION BY {group_col}, _range ORDER BY {index})"
    range_totals = (
        with_range.groupBy(group_col, "_range")
        .agg(expr("count(1) AS n"), expr(f"max({index}) AS highest"))
        .selectExpr(
            group_col,
            "_range",
            f"sum(n) {group_window} - n AS _before",
            f"lag(highest, 1, -1) {group_window} AS _previous",
            f"sum(n) OVER (PARTITION BY {group_col}) AS group_size",
        )
    )
    return with_range.join(range_totals, [group_col, "_range"]).selectExpr(
        *df.columns,
        f"_before + row_number() {range_window} - 1 AS position",
        f"coalesce(lag({index}) {range_window}, _previous) AS previous",
        "group_size",
    )
