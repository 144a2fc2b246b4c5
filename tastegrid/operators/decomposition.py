"""SVD, PCA and projections of a tall-and-skinny matrix of ``(id, vec)`` rows.

One pass reduces the rows to a small triangular factor by a tree of QR decompositions (TSQR; Demmel et al.,
2012). It yields the means, the covariance and both the uncentred and the centred SVD, without squaring the
condition number as a Gram matrix would. All per-row outputs are then map-only transformations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, sqrt

from tastegrid.functions.arrays import from_matrix, to_matrix
from tastegrid.functions.vectors import dot, multiply_by_matrix, vector_sum
from tastegrid.plans.folding import tree_reduce
from tastegrid.plans.staging import create_small_table

# Singular values below this fraction of the largest are treated as 0.
RANK_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Projection:
    """The affine transformation ``(row - origin) @ matrix``."""

    matrix: np.ndarray
    origin: np.ndarray | float = 0.0

    def apply(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            "vec", multiply_by_matrix("vec", self.matrix, self.origin)
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Serialize to one ``(dim, mean, weights)`` row per input column. The inverse of :meth:`from_table`."""
        origin = np.broadcast_to(self.origin, len(self.matrix))
        rows = list(
            zip(range(len(self.matrix)), origin, np.ascontiguousarray(self.matrix))
        )
        return create_small_table(
            spark, rows, "dim int, mean double, weights array<double>"
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> Projection:
        rows = table.toArrow().sort_by("dim")
        return cls(to_matrix(rows["weights"]), rows["mean"].to_numpy())


@dataclass(frozen=True)
class Svd:
    """Singular ``values`` in descending order, with the right singular vectors as the columns of ``right``.

    Each vector is signed so that its largest-magnitude entry (the first, on ties) is positive. For a truncated
    SVD, ``rest`` is the sum of squares of the omitted singular values.
    """

    values: np.ndarray
    right: np.ndarray
    rest: float = 0.0

    @classmethod
    def of(cls, factor: np.ndarray) -> Svd:
        _, values, vt = np.linalg.svd(factor)
        values[values < RANK_TOLERANCE * values.max(initial=0)] = 0
        signs = [np.sign(vector[np.abs(vector).round(12).argmax()]) for vector in vt]
        return cls(values, vt.T * signs)

    def left_vectors(self, rows: DataFrame) -> DataFrame:
        """Compute the rows of U. A singular value of 0 produces a column of zeros."""
        scales = np.divide(
            1, self.values, out=np.zeros_like(self.values), where=self.values > 0
        )
        return Projection(self.right * scales).apply(rows)

    def truncation(self, k: int) -> Projection:
        """Return the projection onto the first ``k`` right singular vectors."""
        return Projection(self.right[:, :k])

    def energy(self) -> np.ndarray:
        """Return the cumulative fraction of squared singular values at each rank from 1, or zeros if their sum is 0."""
        cumulative = np.cumsum(self.values**2)
        return (
            cumulative / (cumulative[-1] + self.rest)
            if cumulative.any()
            else cumulative
        )

    def rank_for(self, energy: float) -> int:
        """Return the smallest rank (at least 1) that retains the given fraction of the energy."""
        return int(np.argmax(self.energy() >= energy)) + 1 if len(self.values) else 1


@dataclass(frozen=True)
class Summary:
    """The square R factor from the QR decomposition of a matrix with a column of ones prepended.

    The first row encodes the row count and column means; the trailing submatrix is the factor of the centred matrix.
    """

    factor: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame) -> Summary:
        factor = triangular_factor(rows.selectExpr("array(1D) || vec AS vec"))
        return cls(factor if factor.size else np.zeros((1, 1)))

    def merge(self, other: Summary) -> Summary:
        """Return the summary of the combined rows of both matrices."""
        if not (self.count and other.count):
            return self if self.count else other
        return Summary(np.linalg.qr(np.vstack([self.factor, other.factor]), "r"))

    @property
    def count(self) -> int:
        return int(np.rint(self.factor[0, 0] ** 2))

    @property
    def mean(self) -> np.ndarray:
        return self.factor[0, 1:] / self.factor[0, 0]

    def covariance(self) -> np.ndarray:
        """Return the population covariance matrix of the columns."""
        return self.factor[1:, 1:].T @ self.factor[1:, 1:] / self.count

    def svd(self) -> Svd:
        return Svd.of(self.factor[:, 1:])

    def principal_components(self, k: int) -> Projection:
        """Return the projection onto the first ``k`` principal components, centred but neither scaled nor whitened."""
        return Projection(Svd.of(self.factor[1:, 1:]).right[:, :k], self.mean)


def triangular_factor(rows: DataFrame) -> np.ndarray:
    """Compute the square R factor of the ``vec`` rows by TSQR. It preserves column norms and inner products."""

    def compute_r_factor(block: pa.Table) -> pa.Table:
        return pa.table(
            {"vec": from_matrix(np.linalg.qr(to_matrix(block["vec"]), "r"))}
        )

    reduced = tree_reduce(rows.select("vec"), compute_r_factor)
    if not reduced.num_rows:
        return np.zeros((0, 0))
    factor = to_matrix(reduced["vec"])
    return np.pad(factor, ((0, factor.shape[1] - len(factor)), (0, 0)))


def low_rank_approximation(rows: DataFrame, decomposition: Svd, k: int) -> DataFrame:
    """Return the rows of the best rank-``k`` approximation. ``k`` is capped at the number of columns."""
    basis = decomposition.right[:, :k]
    return Projection(basis @ basis.T).apply(rows)


def restore_rows(
    u: DataFrame, singular_values: DataFrame, v: DataFrame, k: int
) -> DataFrame:
    """Reconstruct the rank-``k`` approximation from a stored decomposition, in one map over ``u``.

    ``u`` and ``v`` are ``(id, vec)`` rows, and ``singular_values`` has columns ``k`` and ``singular_value``.
    The ``k`` argument is capped at the number of components.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    values = singular_values.toArrow().sort_by("k")["singular_value"].to_numpy()
    right = to_matrix(v.toArrow().sort_by("id")["vec"], len(values))
    return Projection(
        (right * np.where(np.arange(len(values)) < k, values, 0)).T
    ).apply(u)


def approximation_errors(rows: DataFrame, decomposition: Svd, k: int) -> DataFrame:
    """Return ``(id, error)`` with the Euclidean distance from each row to its rank-``k`` approximation."""
    residual_basis = decomposition.right[:, k:]
    residuals = Projection(residual_basis).apply(rows)
    return residuals.select(
        "id", sqrt(dot("vec", "vec", residual_basis.shape[1])).alias("error")
    )


def energy_retained(spark: SparkSession, decomposition: Svd) -> DataFrame:
    """Return ``(k, singular_value, energy, frobenius_error)`` for every rank."""
    values = decomposition.values
    errors = [np.linalg.norm(values[k + 1 :]) for k in range(len(values))]
    rows = list(zip(range(1, len(values) + 1), values, decomposition.energy(), errors))
    return create_small_table(
        spark,
        rows,
        "k int, singular_value double, energy double, frobenius_error double",
    )


def column_means(rows: DataFrame, dim: int) -> list[float]:
    """Return the mean of each column, or zeros if there are no rows."""
    count, totals = rows.select(F.count("vec"), vector_sum("vec", dim)).first()
    return [total / count if count else 0.0 for total in totals]


def center_columns(rows: DataFrame, dim: int) -> DataFrame:
    """Subtract each column's mean."""
    centered_sql = ", ".join(
        f"vec[{i}] - ({mean!r}D)" for i, mean in enumerate(column_means(rows, dim))
    )
    return rows.withColumn("vec", expr(f"array({centered_sql})"))


def random_projection(dim: int, k: int, seed: int = 42) -> Projection:
    """Create an unscaled ``dim`` by ``k`` standard Gaussian random projection, drawn independently for each ``k``."""
    return Projection(np.random.default_rng([seed, k]).standard_normal((dim, k)))
