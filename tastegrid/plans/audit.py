"""Validate approximate searches against a target recall."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tastegrid.plans.joins import broadcast_if_small
from tastegrid.plans.staging import checkpoint, stage

log = logging.getLogger(__name__)

Search = TypeVar("Search")

# Large enough to estimate a recall near 0.95 with a standard error below 0.01.
AUDIT_SAMPLE_SIZE = 512


def audit_sample(df: DataFrame, key: str) -> DataFrame:
    """Return a deterministic uniform sample of the rows, small enough for an exact search."""
    return df.orderBy(expr(f"xxhash64('audit', {key})"), key).limit(AUDIT_SAMPLE_SIZE)


def iter_search_widths(width: int, exhaustive_width: int, factor: int) -> Iterator[int]:
    """Yield geometrically increasing search widths, ending with the first to reach ``exhaustive_width``."""
    yield width
    while width < exhaustive_width:
        width *= factor
        yield width


def search_until_recall(
    attempts: Iterable[DataFrame],
    ground_truth: DataFrame,
    score_expr: str,
    target_recall: float,
) -> DataFrame:
    """Return the first search result that reaches ``target_recall``, or else the last. Log each attempt's recall.

    ``attempts`` are ordered by increasing width. ``ground_truth`` holds the exact neighbours of a sample of ids. A row
    counts as a hit if its ``score_expr``, a SQL expression, is at least the lowest ground-truth score for its id.
    """
    thresholds = stage(
        ground_truth.groupBy("id").agg(
            expr(f"min({score_expr}) - 1e-9 AS bar"), expr("count(1) AS n")
        ),
        wanted="coalesce(sum(n), 0)",
    )
    for attempt in attempts:
        result = checkpoint(attempt)
        hits = (
            result.join(broadcast_if_small(thresholds), "id")
            .where(f"{score_expr} >= bar")
            .count()
        )
        expected = thresholds.metrics["wanted"]
        log.info(
            "search reached a recall of %.3f on %d audited neighbours",
            hits / expected if expected else 1,
            expected,
        )
        if hits >= target_recall * expected:
            return result
    log.warning("no search reached a recall of %.3f", target_recall)
    return result


def skip_low_recall_searches(
    searches: Iterable[Search],
    run_trial: Callable[[Search], DataFrame],
    ground_truth: DataFrame,
    score_expr: str,
    target_recall: float,
) -> Iterator[Search]:
    """Skip to the first search that reaches ``target_recall`` in a trial on the audit sample, or else to the last."""
    searches, last_tried = iter(searches), []

    def iter_trials() -> Iterator[DataFrame]:
        for search in searches:
            last_tried[:] = [search]
            yield run_trial(search)

    search_until_recall(iter_trials(), ground_truth, score_expr, target_recall)
    return chain(last_tried, searches)
