"""Jobs that ingest text files and log batches into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tastegrid.operators.feedback import latest_ratings, merge_ratings
from tastegrid.sources.formats import (
    read_interactions,
    read_points,
    read_ratings,
    read_score_requests,
)
from tastegrid.sources.incremental import KeyedTable
from tastegrid.sources.store import VersionedStore, Version, publish_tables


def load_ratings(spark: SparkSession, path: str, output: str) -> Version:
    """Publish the parseable lines of a ratings file as ``ratings``."""
    return publish_tables(output, ratings=read_ratings(spark, path))


def load_interactions(spark: SparkSession, path: str, output: str) -> Version:
    """Publish a ratings file as ``interactions``: one row per user-item pair, with its line count."""
    pairs = (
        read_interactions(spark, path)
        .groupBy("user_id", "item_id")
        .agg(expr("count(1) AS n_lines"))
    )
    return publish_tables(output, interactions=pairs)


def load_score_requests(spark: SparkSession, path: str, output: str) -> Version:
    """Publish the parseable lines of a request file as ``requests``."""
    return publish_tables(
        output, requests=read_score_requests(spark, path).drop("pair")
    )


def load_points(
    spark: SparkSession, path: str, output: str, dim: int | None = None
) -> Version:
    """Publish a points file as ``points`` and ``quarantine``."""
    with VersionedStore(spark, output).publish() as version:
        write_points(read_points(spark, path, dim), version)
    return version


def write_points(parsed: DataFrame, version: Version) -> DataFrame:
    """Write valid lines to ``points`` and malformed lines to ``quarantine`` in one pass, and return ``points``."""
    rows = parsed.selectExpr(
        "* EXCEPT (line)",
        "line_no AS id",
        "IF(status = 'ok', NULL, line) AS line",
        "IF(status = 'ok', 'points', 'quarantine') AS part",
    )
    version.write_split(
        "lines",
        rows,
        points=["id", "vec"],
        quarantine=["line_no", "line", "n_tokens", "status"],
    )
    return version.read("points")


class CurrentRatings:
    """A persisted table of the latest valid rating per user-item pair, updated from rating log batches.

    Merges are idempotent and order-independent, so it is safe to replay a batch after an interruption.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.table = KeyedTable(spark, root, merge_ratings, "user_id")

    def merge(self, log_batch: DataFrame) -> None:
        """Upsert a batch of ratings. A batch that does not match the log schema is rejected before any write."""
        self.table.upsert(latest_ratings(log_batch))

    def read(self) -> DataFrame:
        return self.table.read()
