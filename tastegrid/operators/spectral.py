"""Leading eigenpairs and singular vectors of large sparse matrices.

Every multiplication is a Spark job, so plain power iteration, with hundreds of iterations per vector, is too
expensive. Block Lanczos (Golub and Underwood, 1977) computes the same products but retains the earlier ones and
takes their best linear combination, which needs about ten iterations for all vectors and no deflation. The
vectors stay distributed throughout; only a triangular factor as wide as the basis is collected to the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from tastegrid.functions.draws import normal_vector
from tastegrid.functions.vectors import array_sql, dot, multiply_by_matrix
from tastegrid.operators.decomposition import RANK_TOLERANCE, triangular_factor
from tastegrid.operators.sparse import (
    VECTOR_ROWS,
    LinearOperator,
    SparseMatrix,
    multiply_chain,
    num_vector_partitions,
)
from tastegrid.plans.buckets import in_buckets
from tastegrid.plans.joins import lookup_each
from tastegrid.plans.staging import Staged, checkpoint, create_small_table, stage

log = logging.getLogger(__name__)

TOLERANCE = 1e-6
MAX_ITERATIONS = 10_000

# Restart from the best two blocks when the basis would exceed this many blocks.
BLOCKS_BEFORE_RESTART = 12

# Above this row count, each basis block is stored as a bucketed table, so an iteration shuffles only the new block.
BASIS_ROWS = VECTOR_ROWS

# Directions with a norm below this fraction of the largest are treated as rounding noise.
NOISE = 1e-13


@dataclass(frozen=True)
class Eigenpairs:
    """Eigenvalues by descending magnitude, with one unit eigenvector per array position in ``vectors (idx, vec)``.

    Signs are normalized so that each vector's largest-magnitude entry is positive, with ties broken by lowest ``idx``.
    """

    values: np.ndarray
    vectors: Staged
    residuals: np.ndarray
    converged: np.ndarray
    iterations: int

    def entries(self) -> DataFrame:
        """Return ``(component, idx, entry, eigenvalue)`` rows, with components numbered from 1."""
        exploded = self.vectors.df.selectExpr("idx", "posexplode(vec) AS (n, entry)")
        return exploded.selectExpr(
            "n + 1 AS component",
            "idx",
            "entry",
            f"{array_sql(self.values)}[n] AS eigenvalue",
        )

    def report(self) -> DataFrame:
        """Return a convergence report as ``(component, eigenvalue, residual, converged, iterations)``."""
        components = zip(self.values, self.residuals, self.converged)
        rows = [
            (n + 1, *component, self.iterations)
            for n, component in enumerate(components)
        ]
        schema = "component int, eigenvalue double, residual double, converged boolean, iterations int"
        return create_small_table(self.vectors.df.sparkSession, rows, schema)


@dataclass(frozen=True)
class TruncatedSvd:
    """Positive singular ``values``, with unit ``left`` and ``right`` singular vectors as ``(idx, vec)`` tables."""

    values: np.ndarray
    left: Staged
    right: Staged

    def coordinates(self) -> Staged:
        """Project each row onto the right vectors, as ``(idx, vec)``. Norms and angles match the approximation's."""
        return self.left.select(
            "idx", f"zip_with(vec, {array_sql(self.values)}, (x, s) -> x * s) AS vec"
        )

    def cells(self, df: DataFrame, row: str, column: str, output_col: str) -> DataFrame:
        """Add the low-rank approximation's value at each row and column; 0 outside the matrix."""
        left = self.coordinates().select(f"idx AS {row}", "vec AS _left")
        lookup_tables = [left, self.right.select(f"idx AS {column}", "vec AS _right")]
        joined = lookup_each(df, lookup_tables, "left")
        return joined.select(
            *df.columns,
            coalesce(dot("_left", "_right", len(self.values)), lit(0.0)).alias(
                output_col
            ),
        )


def block_width(k: int) -> int:
    """Return the number of vectors to multiply per iteration when computing ``k`` eigenpairs."""
    return max(8, k + 3)


def power_iteration(
    matrix: SparseMatrix,
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
    seed: int = 42,
) -> Eigenpairs:
    """Compute the dominant eigenpair of a symmetric matrix."""
    return leading_eigenpairs([matrix], 1, tolerance, max_iterations, seed)


def leading_eigenpairs(
    factors: Sequence[LinearOperator],
    k: int,
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
    seed: int = 42,
    floor: float = 0.0,
    is_nonnegative: bool = False,
) -> Eigenpairs:
    """Compute the ``k`` largest-magnitude eigenpairs of a symmetric matrix product without materializing it.

    A pair has converged when one more multiplication would change its unit vector by less than ``tolerance``,
    ignoring sign, or when its residual is below ``floor``, the precision limit of the products.

    If the product ``is_nonnegative``, so is its dominant eigenvector, which thus cannot be orthogonal to a constant
    vector. A tall basis then starts from that one vector instead of a random block, which shuffles far less data.
    """
    if k < 1 or max_iterations < 1:
        raise ValueError("k and max_iterations must be at least 1")
    indices = factors[-1].column_ids.select("idx")
    if not indices.rows:
        empty_vectors = indices.select("idx", "CAST(array() AS array<double>) AS vec")
        return Eigenpairs(np.zeros(0), empty_vectors, np.zeros(0), np.zeros(0, bool), 0)
    is_tall = indices.rows > BASIS_ROWS
    num_buckets = num_vector_partitions(indices)
    is_single_vector = is_nonnegative and is_tall and k == 1
    block_size = min(block_width(k), indices.rows)
    initial_vec, width = (
        (F.expr("array(1D)"), 1)
        if is_single_vector
        else (normal_vector(block_size, 1.0, seed, "start", "idx"), block_size)
    )

    def bucket_if_tall(block_df: DataFrame, is_partitioned: bool = False) -> DataFrame:
        return (
            in_buckets(block_df, num_buckets, ["idx"], is_partitioned)
            if is_tall
            else block_df
        )

    basis = [bucket_if_tall(indices.df.withColumn("vec", initial_vec))]
    projected = np.zeros((0, 0))

    for iteration in range(1, max_iterations + 1):
        # Extend the basis with the image of its last block, then run Rayleigh-Ritz on its triangular factor.
        last_block = basis[-1].selectExpr(
            "idx", f"slice(vec, -{width}, {width}) AS vec"
        )
        extended = _concat_vectors(
            [*basis, bucket_if_tall(multiply_chain(factors, last_block, width))]
        )
        extended = extended if is_tall else checkpoint(extended)
        step = _RitzStep.take(triangular_factor(extended), projected, width)

        thresholds = np.maximum(
            tolerance * np.abs(step.values), max(NOISE * np.abs(step.values[0]), floor)
        )
        converged = (step.residuals <= thresholds)[:k]
        width = step.next_block.shape[1]
        if converged.all() or not width:
            break
        reused_blocks = []
        ritz_vectors = step.vectors
        projected = np.diag(step.values)
        if len(projected) + width > BLOCKS_BEFORE_RESTART * block_size:
            ritz_vectors = ritz_vectors[:, : 2 * block_size]
            projected = projected[: 2 * block_size, : 2 * block_size]
        elif is_tall:
            reused_blocks = basis
            ritz_vectors = ritz_vectors[:, :0]
            projected = step.projected
        new_block = extended.withColumn(
            "vec", multiply_by_matrix("vec", np.hstack([ritz_vectors, step.next_block]))
        )
        basis = [*reused_blocks, bucket_if_tall(new_block, is_partitioned=True)]

    level = logging.INFO if converged.all() else logging.WARNING
    log.log(
        level,
        "%d of %d eigenpairs converged in %d iterations",
        converged.sum(),
        len(converged),
        iteration,
    )
    vectors = extended.withColumn("vec", multiply_by_matrix("vec", step.vectors[:, :k]))
    return Eigenpairs(
        step.values[:k],
        _normalize_signs(vectors, len(converged)),
        step.residuals[:k],
        converged,
        iteration,
    )


def truncated_svd(
    matrix: SparseMatrix, k: int, tolerance: float = 1e-5
) -> TruncatedSvd:
    """Compute the ``k`` leading singular triplets, or fewer if the rank is lower."""
    eigenpairs = leading_eigenpairs([matrix.transposed, matrix], k, tolerance)
    values = np.sqrt(
        eigenpairs.values[
            eigenpairs.values > RANK_TOLERANCE**2 * eigenpairs.values.max(initial=0)
        ]
    )
    right = eigenpairs.vectors.select("idx", f"slice(vec, 1, {len(values)}) AS vec")
    if not len(values):
        return TruncatedSvd(values, right.where("false"), right)
    scale_expr = f"zip_with(vec, {array_sql(values)}, (x, s) -> x / s) AS vec"
    return TruncatedSvd(
        values,
        stage(matrix.times(right.df, len(values)).selectExpr("idx", scale_expr)),
        right,
    )


@dataclass(frozen=True)
class _RitzStep:
    """Result of a Rayleigh-Ritz step: the best eigenpair estimates within a basis, and the directions to add next.

    ``vectors`` and ``next_block`` are coefficients on the columns of the extended basis. ``projected`` is the matrix
    projected onto the full basis.
    """

    values: np.ndarray
    vectors: np.ndarray
    residuals: np.ndarray
    next_block: np.ndarray
    projected: np.ndarray

    @classmethod
    def take(cls, factor: np.ndarray, projected: np.ndarray, width: int) -> _RitzStep:
        """Run one step. ``projected`` is the matrix projected onto the basis without its last ``width`` columns."""
        basis = factor[:, :-width]
        image = factor[:, -width:]
        basis_size = basis.shape[1]
        projected = np.pad(projected, (0, width))
        projected[:, -width:] = basis.T @ image
        projected[-width:, :] = projected[:, -width:].T.copy()

        whitening = np.linalg.inv(basis[:basis_size])
        values, vectors = np.linalg.eigh(whitening.T @ projected @ whitening)
        order = np.lexsort((-values, -np.abs(values)))
        values = values[order]
        vectors = whitening @ vectors[:, order]

        # The factor's last rows hold the component of the image that is orthogonal to the basis.
        orthogonal = image[basis_size:]
        residuals = np.linalg.norm(orthogonal @ vectors[-width:], axis=0)
        _, sigma, directions = np.linalg.svd(orthogonal)
        above_noise = sigma > NOISE * np.linalg.norm(image, 2)
        next_block = np.vstack([-whitening @ image[:basis_size], np.eye(width)]) @ (
            directions[above_noise].T / sigma[above_noise]
        )
        return cls(
            values,
            np.pad(vectors, ((0, width), (0, 0))),
            residuals,
            next_block,
            projected,
        )


def _concat_vectors(dfs: Sequence[DataFrame]) -> DataFrame:
    """Join ``(idx, vec)`` tables and concatenate their vectors. Co-bucketed tables join without a shuffle."""
    aliased = [df.selectExpr("idx", f"vec AS vec{n}") for n, df in enumerate(dfs)]
    joined = reduce(lambda a, b: a.join(b.hint("shuffle_hash"), "idx"), aliased)
    return joined.selectExpr("idx", f"concat({', '.join(joined.columns[1:])}) AS vec")


def _normalize_signs(vectors: DataFrame, k: int) -> Staged:
    peak_exprs = [
        f"min_by(vec[{n}], struct(-rint(abs(vec[{n}]) * 1e9), idx))" for n in range(k)
    ]
    staged = stage(vectors, **{f"peak{n}": expr for n, expr in enumerate(peak_exprs)})
    signed_exprs = [
        f"{'-' if staged.metrics[f'peak{n}'] < 0 else ''}vec[{n}]" for n in range(k)
    ]
    return replace(
        staged,
        df=staged.df.selectExpr("idx", f"array({', '.join(signed_exprs)}) AS vec"),
    )
