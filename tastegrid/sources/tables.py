"""Schemas and reader for the standard Parquet tables, and schema validation for operator inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

LINES_SCHEMA = "line_no bigint, line string"

SCHEMAS = {
    "rating_log": "seq bigint, user_id bigint, item_id bigint, rating double, rated_at timestamp_ntz",
    "rating_lines": LINES_SCHEMA,
    "score_requests": "request_id bigint, user_id bigint, item_id bigint, ts string",
    "request_lines": LINES_SCHEMA,
    "target_users": "user_id bigint",
    "preference_triplets": "triplet_id bigint, user_id bigint, pos_item bigint, neg_item bigint",
    "user_factors": "user_id bigint, vec array<double>",
    "item_factors": "item_id bigint, vec array<double>, bias double",
    "point_vectors": "point_id bigint, vec array<double>",
    "point_lines": LINES_SCHEMA,
    "matrix_rows": "row_id bigint, vec array<double>",
    "matrix_cells": "i bigint, j bigint, weight double",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def require_columns(df: DataFrame, schema: str) -> DataFrame:
    """Select the columns of a DDL schema, raising ``ValueError`` if any is missing or has the wrong type."""
    expected_schema = StructType.fromDDL(schema)
    actual_types = dict(df.dtypes)
    errors = [
        f"{column.name} must be {column.dataType.simpleString()}, but is {actual_types.get(column.name, 'missing')}"
        for column in expected_schema
        if actual_types.get(column.name) != column.dataType.simpleString()
    ]
    if errors:
        raise ValueError("; ".join(errors))
    return df.selectExpr(*expected_schema.names)
