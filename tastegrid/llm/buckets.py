"""Comparing the rows that share a hash bucket, without ever listing their pairs.

Near copies share most of their buckets, so buckets with the same smallest member, their ``pivot``, are merged
into one group, and a row is shipped to a few groups instead of to dozens of buckets. Groups are cut into blocks
of bounded weight. A task meets two blocks and returns no more rows than it was given.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastegrid.functions.arrays import columns
from tastegrid.plans.joins import lookup
from tastegrid.plans.limits import get_shuffle_partitions
from tastegrid.plans.staging import stage

Comparison = Callable[[pa.Table, np.ndarray, np.ndarray], Mapping[str, Any]]


def build_candidate_groups(entries: DataFrame) -> DataFrame:
    """Replace the ``bucket`` of each ``id`` by its ``pivot``. Any two ids that share a bucket share a pivot."""
    spans = entries.groupBy("bucket").agg(
        expr("min(id) AS pivot"), expr("max(id) AS highest")
    )
    shared = stage(spans.where("pivot < highest").drop("highest"))
    return lookup(entries, shared, "bucket").drop("bucket").distinct()


def assign_pivot_blocks(members: DataFrame, block_weight: int) -> DataFrame:
    """Place members ``(id, pivot, weight)`` so that each meets its own block and the pivot: linear work.

    That compares all pairs of the groups whose number of ``blocks`` is one.
    """
    sizes = stage(
        members.groupBy("pivot").agg(
            expr(f"ceil(sum(weight) / {block_weight}) AS blocks")
        )
    )
    own = "IF(id = pivot, sequence(0L, blocks - 1), array(pmod(xxhash64(pivot, id), blocks)))"
    placed = lookup(members, sizes, "pivot").selectExpr("*", f"explode({own}) AS block")
    return placed.selectExpr("*", "block AS first_partner", "block AS last_partner")


def assign_cross_family_blocks(members: DataFrame, block_weight: int) -> DataFrame:
    """Place members ``(id, pivot, weight, family)`` so that any two of a group meet once if their families differ.

    A large group's heaviest family gets blocks of its own that do not meet each other. So a flood of rows that
    are known to belong together costs its size times that of the rest, not its square.
    """
    families = members.groupBy("pivot", "family").agg(expr("sum(weight) AS weight"))
    groups = families.groupBy("pivot").agg(
        expr("max(struct(weight, family)) AS top"), expr("sum(weight) AS total")
    )
    layouts = groups.where("top.weight < total").selectExpr(
        "pivot",
        f"IF(total > {block_weight}, top.family, NULL) AS core",
        f"IF(total > {block_weight}, ceil(top.weight / {block_weight}), 0) AS core_blocks",
        f"ceil((total - top.weight) / {block_weight}) AS other_blocks",
    )
    draw = "xxhash64(pivot, id)"
    return lookup(members, stage(layouts), "pivot").selectExpr(
        *members.columns,
        f"IF(family <=> core, other_blocks + pmod({draw}, core_blocks), pmod({draw}, other_blocks)) AS block",
        "0L AS first_partner",
        "other_blocks + IF(family <=> core, 0, core_blocks) - 1 AS last_partner",
    )


def compare_blocks(
    placed: DataFrame, compare: Comparison, schema: str, apart: Sequence[str] = ()
) -> DataFrame:
    """Call ``compare(rows, left, right)`` for each meeting of two blocks, given as places in ``rows``.

    Where a block meets itself, both list all rows. Rows that differ in a column of ``apart`` never meet.
    """
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def meet(rows: pa.Table) -> pa.Table:
        block, low, high = columns(rows, "block", "low", "high")
        result = compare(
            rows, np.flatnonzero(block == low), np.flatnonzero(block == high)
        )
        return pa.Table.from_pydict(result, arrow_schema)

    copies = placed.selectExpr(
        "*", "explode(sequence(first_partner, last_partner)) AS partner"
    ).selectExpr(
        "* EXCEPT (first_partner, last_partner, partner)",
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
    )
    # A meeting's work far exceeds its bytes, so adaptive execution may not merge these tasks.
    meeting = ["pivot", "low", "high", *apart]
    return (
        copies.repartition(get_shuffle_partitions(placed.sparkSession), *meeting)
        .groupBy(meeting)
        .applyInArrow(meet, struct)
    )
