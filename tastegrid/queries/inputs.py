"""Readers that load the standard tables in the formats expected by operators and jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tastegrid.operators import feedback
from tastegrid.operators.factors import FactorModel
from tastegrid.operators.matrices import valid_rows
from tastegrid.plans.joins import broadcast_if_small
from tastegrid.plans.ranking import with_index
from tastegrid.plans.staging import Staged, new_scratch_path
from tastegrid.sources.lines import write_lines
from tastegrid.sources.tables import read_table

# Vector dimensions of the standard tables.
POINT_DIM = 16
POINT_LINE_DIM = 8
MATRIX_DIM = 8
EMBEDDING_DIM = 64

# Train/test split: evaluations train on data before this date and test on the rest.
CUTOFF = "2024-10-01"


@dataclass(frozen=True)
class TextFile:
    """A text file restored from an archived ``(line_no, line)`` table for jobs that take file input."""

    lines: DataFrame
    path: str

    @classmethod
    def restore(cls, spark: SparkSession, folder: str, table: str) -> TextFile:
        file = cls(read_table(spark, folder, table), new_scratch_path(spark, table))
        write_lines(file.lines, file.path, "line_no")
        return file

    def renumber(self, df: DataFrame) -> DataFrame:
        """Map ``line_no`` from file positions back to the source table's line numbers, which may have gaps."""
        min_line_no, max_line_no, n_lines = self.lines.selectExpr(
            "min(line_no)", "max(line_no)", "count(1)"
        ).first()
        if (min_line_no, max_line_no) == (1, n_lines):
            return df
        line_no_lookup = with_index(
            self.lines.select("line_no"), ["line_no"], "position"
        )
        indexed = df.selectExpr("* EXCEPT (line_no)", "line_no - 1 AS position")
        return indexed.join(broadcast_if_small(line_no_lookup), "position").select(
            df.columns
        )


def rating_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rating_log")


def target_users(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "target_users")


def utility(spark: SparkSession, folder: str) -> Staged:
    return feedback.utility_matrix(rating_log(spark, folder))


def positives(spark: SparkSession, folder: str) -> DataFrame:
    return feedback.implicit_positives(rating_log(spark, folder))


def read_factor_model(spark: SparkSession, folder: str) -> FactorModel:
    return FactorModel.from_tables(
        read_table(spark, folder, "user_factors"),
        read_table(spark, folder, "item_factors"),
    )


def points(spark: SparkSession, folder: str) -> DataFrame:
    return valid_rows(read_table(spark, folder, "point_vectors"), "point_id", POINT_DIM)


def read_small_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return valid_rows(read_table(spark, folder, "matrix_rows"), "row_id", MATRIX_DIM)
