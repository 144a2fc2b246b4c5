"""Tests for shared query plans: correctness, and partition balance when one hot key has a third of the rows."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from tastegrid.plans.audit import search_until_recall, iter_search_widths
from tastegrid.plans.folding import tree_reduce
from tastegrid.plans.joins import lookup
from tastegrid.plans.ranking import (
    WINDOW_GROUP_LIMIT_KEY,
    top_n,
    with_index,
    with_position,
)
from tastegrid.plans.staging import get_staging_dir, create_small_table, stage
from tastegrid.plans.tiles import TileGrid, map_tiles
from tastegrid.queries import ratings
from tests.support import collect_sorted_rows


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def skewed_df(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    return spark.range(3000, numPartitions=4).selectExpr(
        key_expr, "id % 500 AS payload"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_standard_join(either_spark, how):
    fact_df = skewed_df(either_spark)
    lookup_df = either_spark.range(200).selectExpr("id % 150 AS key", "id AS value")
    assert collect_sorted_rows(
        lookup(fact_df, stage(lookup_df), "key", how)
    ) == collect_sorted_rows(fact_df.join(lookup_df, "key", how))


def test_lookup_balances_hot_and_null_keys_without_broadcast(tight_spark, capsys):
    joined_df = lookup(
        skewed_df(tight_spark),
        stage(tight_spark.range(3000).toDF("key")),
        "key",
        "left",
    )
    assert "SortMergeJoin" in get_query_plan(joined_df, capsys)
    tight_spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    finally:
        tight_spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert max(partition_sizes) < 3000 / 5


def test_stage_measures_rows_and_bytes(spark):
    staged = stage(
        spark.range(10).selectExpr("array_repeat(1D, 1000) AS vec", "id"),
        total="sum(id)",
    )
    assert (staged.rows, staged.metrics) == (10, {"total": 45})
    assert 80_000 < staged.size < 81_000


def test_staging_on_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_staging_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("n", [3, 8192])
def test_top_n_applies_group_limit_before_shuffle(spark, capsys, n):
    df = spark.newSession().range(100_000).selectExpr("id % 2 AS key", "id")
    assert "Partial" in get_query_plan(top_n(df, ["key"], ["id"], n), capsys)


def test_top_n_above_window_group_limit_splits_groups_without_changing_config(
    spark, capsys
):
    session = spark.newSession()
    session.conf.set(WINDOW_GROUP_LIMIT_KEY, "2")
    top_df = top_n(
        session.range(1000).selectExpr("id % 2 AS key", "id"), ["key"], [desc("id")], 3
    )
    assert "_source" in get_query_plan(top_df, capsys)
    assert collect_sorted_rows(top_df) == [
        (0, 994, 3),
        (0, 996, 2),
        (0, 998, 1),
        (1, 995, 3),
        (1, 997, 2),
        (1, 999, 1),
    ]
    assert session.conf.get(WINDOW_GROUP_LIMIT_KEY) == "2"


def test_index_is_contiguous_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    indexed_df = with_index(
        session.range(500).selectExpr("id * id AS square"), [desc("square")], "n"
    ).df
    assert indexed_df.rdd.getNumPartitions() > 1
    assert collect_sorted_rows(indexed_df) == [(n * n, 499 - n) for n in range(500)]


def test_positions_within_groups(either_spark):
    groups = {1: list(range(0, 300, 2)), 2: [5, 250], 3: [299]}
    df = create_small_table(
        either_spark,
        [(g, i) for g, ids in groups.items() for i in ids],
        "g long, i long",
    )
    expected = [
        (g, i, n, [-1, *ids][n], len(ids))
        for g, ids in groups.items()
        for n, i in enumerate(ids)
    ]
    assert collect_sorted_rows(with_position(df, "g", "i", 300)) == expected


def test_tree_reduce_merges_many_partitions(spark):
    def take_top_three(table):
        return table.sort_by([("id", "descending")]).slice(0, 3)

    assert tree_reduce(spark.range(1000, numPartitions=40), take_top_three)[
        "id"
    ].to_pylist() == [999, 998, 997]


@pytest.mark.parametrize("left, right", [(0, 0), (1, 10**6), (10**9, 10**8)])
def test_grid_blocks_stay_within_size_limit(spark, left, right):
    grid = TileGrid.covering(spark, left, right, 1000)
    assert max(left / grid.left_blocks, right / grid.right_blocks) <= 1000


def test_map_tiles_preserves_arrays_and_nulls_per_input(spark):
    inputs = [
        create_small_table(spark, [(0, 7)], "tile long, plain long"),
        create_small_table(
            spark, [(0, [1, 2]), (0, None), (1, [])], "tile long, ids array<long>"
        ),
        create_small_table(spark, [(1, [0.5])], "tile long, vec array<float>"),
    ]

    def describe_tile(*tables):
        yield {
            "seen": [
                " ".join(
                    sorted(
                        str(value) for table in tables for value in table[1].to_pylist()
                    )
                )
            ]
        }

    assert collect_sorted_rows(map_tiles(inputs, 2, describe_tile, "seen string")) == [
        ("7 None [1, 2]",),
        ("[0.5] []",),
    ]


def test_search_widens_until_target_recall_is_reached(spark):
    def create_scores_df(*scores):
        return create_small_table(
            spark, [(1, score) for score in scores], "id long, score double"
        )

    exact_df = create_scores_df(9, 8)
    zero_recall_df = create_scores_df(2, 1)
    half_recall_df = create_scores_df(9, 1)
    for recall, expected_df in ((0.5, half_recall_df), (0.9, exact_df)):
        assert collect_sorted_rows(
            search_until_recall(
                [zero_recall_df, half_recall_df, exact_df], exact_df, "score", recall
            )
        ) == collect_sorted_rows(expected_df)
    assert list(iter_search_widths(2, 20, 4)) == [2, 8, 32]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample, capsys):
    plan = get_query_plan(ratings.dense_rating_rows(spark, sample.folder), capsys)
    assert "GreaterThan(rating,0.0)" in plan and "LessThanOrEqual(item_id,1000)" in plan
    assert "struct<user_id:bigint,item_id:bigint>" in get_query_plan(
        ratings.interaction_stats(spark, sample.folder), capsys
    )
