"""Distributed sparse matrices and matrix-vector multiplication on DataFrames.

Vectors are processed in blocks: an ``(idx, vec)`` DataFrame holds one vector per position of the ``vec`` array.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tastegrid.functions.vectors import is_finite, vector_sum
from tastegrid.operators.bands import band_products, can_multiply_by_bands, write_bands
from tastegrid.plans.blocks import Blocks
from tastegrid.plans.buckets import Bucketed
from tastegrid.plans.joins import fits_broadcast, lookup, lookup_each
from tastegrid.plans.limits import get_parallelism, num_chunks
from tastegrid.plans.staging import Staged, checkpoint, stage, stage_all
from tastegrid.sources.tables import SCHEMAS, require_columns

# Number of vector block rows per task.
VECTOR_ROWS = 1 << 16


def num_vector_partitions(indices: Staged) -> int:
    """Return the number of hash partitions for vectors. Using the same count across steps avoids a shuffle."""
    return max(
        get_parallelism(indices.df.sparkSession), num_chunks(indices.rows, VECTOR_ROWS)
    )


def stage_vector_block(df: DataFrame, rows: int, width: int) -> Staged:
    """Wrap ``(idx, vec)`` rows as ``Staged``, deriving the size from the row count and width without a scan."""
    return Staged(df, rows, rows * (48 + 8 * width))


class LinearOperator(Protocol):
    """An explicit or implicit matrix that can multiply a block of ``(idx, vec)`` vectors."""

    column_ids: Staged

    def times(self, vectors: DataFrame, width: int) -> DataFrame: ...


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix of ``(i, j, value)`` entries (COO format), with its distinct row and column ``idx`` values."""

    entries: DataFrame
    row_ids: Staged
    column_ids: Staged

    @classmethod
    def of(cls, df: DataFrame, row: str, column: str, value: str) -> SparseMatrix:
        entries = checkpoint(
            df.selectExpr(f"{row} AS i", f"{column} AS j", f"double({value}) AS value")
        )
        return cls(
            entries,
            *stage_all(
                _distinct_indices(entries, "i"), _distinct_indices(entries, "j")
            ),
        )

    @classmethod
    def symmetric(cls, upper_triangle: DataFrame) -> SparseMatrix:
        """Build a symmetric matrix by mirroring the output of :func:`sum_upper_triangle`."""
        mirrored_indices = "slice(array(struct(i, j), named_struct('i', j, 'j', i)), 1, IF(i = j, 1, 2))"
        entries = checkpoint(
            upper_triangle.selectExpr(f"inline({mirrored_indices})", "weight AS value")
        )
        indices = stage(_distinct_indices(entries, "i"))
        return cls(entries, indices, indices)

    @cached_property
    def transposed(self) -> SparseMatrix:
        return SparseMatrix(
            self.entries.selectExpr("j AS i", "i AS j", "value"),
            self.column_ids,
            self.row_ids,
        )

    def upper_half(self) -> DataFrame:
        """Return the upper triangle (``i <= j``) as ``(i, j, weight)`` cells."""
        return self.entries.where("i <= j").withColumnRenamed("value", "weight")

    def times(self, vectors: DataFrame, width: int) -> DataFrame:
        """Multiply the matrix by ``width`` vectors using one join and one sum with map-side aggregation.

        The entries are not shuffled. Vectors too large to broadcast are multiplied by a copy of the entries
        partitioned into row bands (see ``bands``), and even larger ones are joined to a copy bucketed by column.
        Both copies are created lazily. To handle skew, a hot column is split across buckets and a hot row is
        aggregated from partial sums.
        """
        block = self._block(vectors, width)
        if self._needs_bands(block):
            return band_products(
                [self._by_row], block.df, width, num_vector_partitions(self.row_ids)
            )
        joined = (
            lookup(self.entries, block, "j")
            if fits_broadcast(block)
            else self._by_column.lookup(block.df)
        )
        return joined.groupBy(expr("i AS idx")).agg(
            vector_sum("vec", width, "value").alias("vec")
        )

    def _block(self, vectors: DataFrame, width: int) -> Staged:
        return stage_vector_block(
            vectors.selectExpr("idx AS j", "vec"), self.column_ids.rows, width
        )

    def _needs_bands(self, block: Staged) -> bool:
        return not fits_broadcast(block) and can_multiply_by_bands(self.entries, block)

    @cached_property
    def _by_row(self) -> Blocks:
        return write_bands(self.entries, self.row_ids.rows)

    @cached_property
    def _by_column(self) -> Bucketed:
        return Bucketed.store(self.entries, "j", self.column_ids.rows)


def multiply_chain(
    factors: Sequence[LinearOperator], vectors: DataFrame, width: int
) -> DataFrame:
    """Multiply a matrix chain by ``width`` vectors without materializing the chain's product, for iterative use."""
    if all(
        isinstance(matrix, SparseMatrix) for matrix in factors
    ) and _should_use_bands(factors, vectors, width):
        bands = [matrix._by_row for matrix in factors]
        block = factors[-1]._block(vectors, width)
        return band_products(
            bands, block.df, width, num_vector_partitions(factors[0].row_ids)
        )
    for matrix in reversed(factors):
        vectors = matrix.times(vectors, width)
    return vectors


def sum_upper_triangle(contributions: DataFrame) -> DataFrame:
    """Sum ``(i, j, weight)`` contributions into the upper triangle (``i <= j``) of a symmetric matrix.

    Rows with a null index or a null or non-finite weight are dropped.
    """
    valid_df = (
        require_columns(contributions, SCHEMAS["matrix_cells"])
        .dropna()
        .where(is_finite("weight"))
    )
    upper_triangle = valid_df.selectExpr(
        "least(i, j) AS i", "greatest(i, j) AS j", "weight"
    )
    return upper_triangle.groupBy("i", "j").agg(expr("sum(weight) AS weight"))


def rayleigh_quotients(
    matrix: SparseMatrix, vectors: DataFrame, width: int
) -> list[tuple[float, float]]:
    """Return the Rayleigh quotient ``q = v.Mv / v.v`` and residual ``||Mv - qv|| / ||v||`` for each vector ``v``.

    Both are 0 for a zero vector.
    """
    zeros = f"array_repeat(0D, {width})"
    products = matrix.times(vectors, width).selectExpr("idx", "vec AS image")
    joined = checkpoint(
        vectors.join(products, "idx", "full").selectExpr(
            f"nvl(vec, {zeros}) AS v", f"nvl(image, {zeros}) AS w"
        )
    )

    def sum_and_normalize(terms: list[str]) -> list[float]:
        agg_exprs = [
            f"nvl(try_divide(sum({term}), sum(v[{n}] * v[{n}])), 0)"
            for n, term in enumerate(terms)
        ]
        return list(joined.selectExpr(*agg_exprs).first())

    # Use two passes, because expanding the square would lose a small residual to catastrophic cancellation.
    quotients = sum_and_normalize([f"v[{n}] * w[{n}]" for n in range(width)])
    sq_residuals = sum_and_normalize(
        [
            f"pow(w[{n}] - ({quotient!r}D) * v[{n}], 2)"
            for n, quotient in enumerate(quotients)
        ]
    )
    return [
        (quotient, sq_residual**0.5)
        for quotient, sq_residual in zip(quotients, sq_residuals)
    ]


def deflate(cells: DataFrame, eigenvalue: float, vector: Staged) -> DataFrame:
    """Add a ``deflated`` column to ``(i, j, weight)`` cells, given an eigenvalue and a unit ``(idx, entry)`` vector.

    The deflated matrix is dense, but each cell missing from the input is just ``-eigenvalue * v[i] * v[j]``.
    """
    joined = lookup_each(
        cells,
        [vector.select(f"idx AS {axis}", f"entry AS at_{axis}") for axis in "ij"],
        "left",
    )
    return joined.selectExpr(
        "i",
        "j",
        "weight",
        f"weight - ({float(eigenvalue)!r}D) * nvl(at_i * at_j, 0) AS deflated",
    )


def deflate_by(
    matrix: SparseMatrix, vector: DataFrame
) -> tuple[DataFrame, float, DataFrame]:
    """Apply :func:`deflate` to a symmetric matrix using an ``(idx, entry)`` vector of any norm and sign.

    Returns the deflated upper triangle (``i <= j``), the Rayleigh quotient used as the eigenvalue, and the
    normalized vector. A zero vector has a quotient of 0 and leaves the matrix unchanged.
    """
    staged = stage(
        vector.selectExpr("idx", "double(entry) AS entry"), largest="max(abs(entry))"
    )
    # Scale by the largest absolute entry first to avoid overflow or underflow when squaring.
    scaled = staged.select(
        "idx", f"entry / {staged.metrics['largest'] or 1.0!r}D AS entry"
    )
    norm = scaled.df.selectExpr("sqrt(sum(entry * entry))").first()[0]
    unit_vector = scaled.select("idx", f"entry / {norm or 1.0!r}D AS entry")
    ((quotient, _),) = rayleigh_quotients(
        matrix, unit_vector.df.selectExpr("idx", "array(entry) AS vec"), 1
    )
    return deflate(matrix.upper_half(), quotient, unit_vector), quotient, unit_vector.df


def _should_use_bands(
    factors: Sequence[SparseMatrix], vectors: DataFrame, width: int
) -> bool:
    """Return whether to multiply by row bands.

    Even with broadcast vectors, each task shuffles a partial sum per matrix row, which is too costly for tall matrices.
    """
    operands = [(matrix, matrix._block(vectors, width)) for matrix in factors]
    is_large = any(
        matrix.row_ids.rows > VECTOR_ROWS or not fits_broadcast(block)
        for matrix, block in operands
    )
    return is_large and all(
        can_multiply_by_bands(matrix.entries, block) for matrix, block in operands
    )


def _distinct_indices(entries: DataFrame, column: str) -> DataFrame:
    return entries.selectExpr(f"{column} AS idx").distinct()
