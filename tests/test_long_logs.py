"""Tests that partition sizes stay bounded as the rating log grows."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from tastegrid.operators.feedback import utility_matrix
from tastegrid.plans import joins
from tastegrid.plans.limits import TASK_ROWS, get_parallelism
from tastegrid.plans.staging import checkpoint
from tests.resources import session_with_limits


def get_max_partition_rows(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_large_log_is_deduplicated_in_bounded_partitions(spark):
    n = 4000 * get_parallelism(spark)
    columns = (
        "id AS seq",
        f"id % {n} DIV 20 AS user_id",
        "id % 20 AS item_id",
        f"1D + id DIV {n} AS rating",
    )
    matrix_df = utility_matrix(
        session_with_limits(spark, {TASK_ROWS: 1000})
        .range(n + 100)
        .selectExpr(*columns)
    ).df
    assert dict(matrix_df.groupBy("rating").count().collect()) == {1: n - 100, 2: 100}
    assert get_max_partition_rows(matrix_df) < 1200


def test_repartition_is_skipped_for_skewed_key(spark):
    df = (
        session_with_limits(spark, {TASK_ROWS: 1000})
        .range(4000 * get_parallelism(spark))
        .selectExpr("greatest(id, 3000) AS key")
    )
    assert joins.repartition_for_aggregation(df, "key") is df
