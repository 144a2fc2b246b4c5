"""Queries for ingesting and validating text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastegrid.jobs import ingest
from tastegrid.plans.staging import new_scratch_path
from tastegrid.queries.inputs import POINT_LINE_DIM, TextFile
from tastegrid.sources.formats import audit_rating_lines
from tastegrid.sources.tables import read_table


def read_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Load the ratings file as a typed table, dropping malformed lines."""
    file = TextFile.restore(spark, folder, "rating_lines")
    return file.renumber(
        ingest.load_ratings(spark, file.path, new_scratch_path(spark, "ratings")).read(
            "ratings"
        )
    )


def read_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Load the ratings file as implicit feedback, taking user-item pairs from lines with exactly four fields."""
    file = TextFile.restore(spark, folder, "rating_lines")
    return ingest.load_interactions(
        spark, file.path, new_scratch_path(spark, "interactions")
    ).read("interactions")


def read_score_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Load the request file, preserving line order, duplicates and raw timestamp strings."""
    file = TextFile.restore(spark, folder, "request_lines")
    version = ingest.load_score_requests(
        spark, file.path, new_scratch_path(spark, "requests")
    )
    return file.renumber(version.read("requests"))


def read_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return each non-blank line of the points file with its parsed vector or rejection reason."""
    file = TextFile.restore(spark, folder, "point_lines")
    version = ingest.load_points(
        spark, file.path, new_scratch_path(spark, "points"), POINT_LINE_DIM
    )
    valid_points = version.read("points").selectExpr(
        "id AS line_no", "size(vec) AS n_tokens", "'ok' AS status", "vec"
    )
    return file.renumber(
        valid_points.unionByName(
            version.read("quarantine").drop("line"), allowMissingColumns=True
        )
    )


def rating_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the ratings file's accepted and rejected lines by reader and rejection reason."""
    return audit_rating_lines(read_table(spark, folder, "rating_lines"))
