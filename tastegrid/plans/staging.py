"""Checkpoint tables to shared storage to truncate lineage, collecting metrics in the same pass."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tastegrid.plans.concurrency import run_concurrently

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


@dataclass(frozen=True)
class Staged:
    """A table that is cheap to re-read, with upper bounds on its row count and size in bytes."""

    df: DataFrame
    rows: int
    size: int
    metrics: Mapping[str, Any] = field(default_factory=dict)

    def select(self, *expressions: str) -> Staged:
        """Select or rename columns; the upper bounds remain valid."""
        return replace(self, df=self.df.selectExpr(*expressions))

    def where(self, condition: Column | str) -> Staged:
        """Filter rows; the upper bounds remain valid."""
        return replace(self, df=self.df.where(condition))


def get_staging_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``. Only local mode may leave that unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="tastegrid-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the staging directory."""
    return f"{get_staging_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a reliable checkpoint that survives executor loss."""
    get_staging_dir(df.sparkSession)
    return df.checkpoint()


def stage(
    df: DataFrame,
    save: Callable[[DataFrame], DataFrame] = checkpoint,
    /,
    **metrics: Column | str,
) -> Staged:
    """Checkpoint or otherwise ``save`` a DataFrame, computing its row count, size and ``metrics`` in the same pass."""
    observation = Observation()
    metric_exprs = {
        "_rows": "count(1)",
        "_size": f"coalesce(sum({_row_bytes(df.schema)}), 0)",
        **metrics,
    }
    metric_cols = [
        (expr(m) if isinstance(m, str) else m).alias(name)
        for name, m in metric_exprs.items()
    ]
    saved_df = save(df.observe(observation, *metric_cols))
    observed = dict(observation.get)
    return Staged(saved_df, observed.pop("_rows"), observed.pop("_size"), observed)


def stage_all(*dfs: DataFrame) -> list[Staged]:
    """Stage independent DataFrames concurrently."""
    get_staging_dir(dfs[0].sparkSession)
    return run_concurrently(dfs[0].sparkSession, *(partial(stage, df) for df in dfs))


def create_small_table(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame of small model data, such as centroids or eigenvalues, whose exact size the planner knows."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def _row_bytes(schema: StructType, prefix: str = "") -> str:
    """Build a SQL expression for the in-memory size of a row or struct, in bytes."""
    quoted_names = ["`" + name.replace("`", "``") + "`" for name in schema.names]
    payload_exprs = [
        _payload_bytes(prefix + name, column.dataType)
        for name, column in zip(quoted_names, schema)
    ]
    return " + ".join([f"{16 + 8 * len(schema)}L", *filter(None, payload_exprs)])


def _payload_bytes(value_expr: str, data_type: DataType) -> str | None:
    """Build a SQL expression for a value's size beyond its fixed 8-byte slot, or return ``None`` if it fits."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"coalesce(octet_length({value_expr}), 0)"
    if isinstance(data_type, StructType):
        return _row_bytes(data_type, f"{value_expr}.")
    if not isinstance(data_type, ArrayType):
        return None
    fixed_size = f"16 + 8L * array_size({value_expr})"
    element_size = _payload_bytes("_element", data_type.elementType)
    total_size = (
        f"aggregate({value_expr}, {fixed_size}, (_total, _element) -> _total + {element_size})"
        if element_size
        else fixed_size
    )
    return f"coalesce({total_size}, 0)"
