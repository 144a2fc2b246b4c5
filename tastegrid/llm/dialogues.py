"""Represent conversations as rows of turns, and as compact digest paths that sort common prefixes together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tastegrid.plans.joins import lookup
from tastegrid.plans.staging import Staged, stage

TURN_ORDER = ("turn", "role", "text")

# Number of SHA-256 digest bytes per turn in a path.
STEP_BYTES = 16


def select_turns(conversations: DataFrame) -> DataFrame:
    """Select ``conv_id``, ``turn``, ``role`` and ``text``, ignoring all other columns.

    A null role or text becomes an empty string. Rows with a null ``conv_id`` are dropped. Downstream, turns are
    ordered by ``turn`` (nulls first), with ties broken bytewise by role, then text. Duplicate rows are separate turns.
    """
    string_exprs = (
        f"coalesce(string({name}), '') AS {name}" for name in ("role", "text")
    )
    turns = conversations.selectExpr(
        "bigint(conv_id) AS conv_id", "bigint(turn) AS turn", *string_exprs
    )
    return turns.where("conv_id IS NOT NULL")


def build_conversation_paths(turns: DataFrame) -> Staged:
    """Return ``(conv_id, path, sizes)``: each conversation's concatenated turn digests and text sizes in bytes.

    Texts are shuffled only for conversations with duplicate turn numbers, where they are needed to break ties.
    """
    paths = stage(_aggregate_paths(turns, "turn"), tied="count_if(is_tied)")
    if paths.metrics["tied"]:
        tied_turns = lookup(
            turns,
            stage(paths.df.where("is_tied").select("conv_id")),
            "conv_id",
            "left_semi",
        )
        paths = stage(
            paths.df.where("NOT is_tied").union(
                _aggregate_paths(tied_turns, *TURN_ORDER)
            )
        )
    return paths.select("conv_id", "path", "sizes")


def _aggregate_paths(turns: DataFrame, *sort_cols: str) -> DataFrame:
    digest = f"left(sha2(concat(octet_length(role), ':', role, text), 256), {2 * STEP_BYTES})"
    step = f"struct({', '.join(sort_cols)}, {digest} AS digest, octet_length(text) AS size)"
    return (
        turns.groupBy("conv_id")
        .agg(expr(f"sort_array(collect_list({step})) AS steps"))
        .selectExpr(
            "conv_id",
            "unhex(array_join(steps.digest, '')) AS path",
            "steps.size AS sizes",
            "size(array_distinct(steps.turn)) < size(steps) AS is_tied",
        )
    )
