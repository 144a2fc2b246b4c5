"""Compute the leading singular vectors and principal components of a matrix of any width.

Up to about a thousand columns, a single pass computes all of them (see ``decomposition``). For wider matrices, no
width-by-width matrix is materialized. A randomized range finder (Halko, Martinsson and Tropp, 2011; Musco and Musco,
2015) repeatedly multiplies a block of Gaussian vectors by the matrix and its transpose, and selects the best directions
in the accumulated subspace until their residuals are small (see ``spectral``). Mean centring is applied to each
product rather than to the stored matrix, which preserves sparsity.

The input is either ``(id, vec)`` rows of finite values or ``(id, dim, value)`` cells with arbitrary ``dim``
indices. Duplicate cells are summed, and cells with a null field or a non-finite value are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tastegrid.functions.arrays import from_matrix, to_matrix
from tastegrid.functions.vectors import array_sql, is_finite, vector_sum
from tastegrid.operators.decomposition import RANK_TOLERANCE, Projection, Summary, Svd
from tastegrid.operators.matrices import matrix_cells
from tastegrid.operators.sparse import SparseMatrix, multiply_chain, stage_vector_block
from tastegrid.operators.spectral import NOISE, block_width, leading_eigenpairs
from tastegrid.plans.joins import fits_broadcast, lookup
from tastegrid.plans.staging import Staged, create_small_table, stage
from tastegrid.sources.store import Version

WIDEST_IN_ONE_PASS = 1024
TOLERANCE = 1e-5

COLUMN_SCHEMA = "dim long, mean double, weights array<double>"
SPECTRUM_SCHEMA = "component int, singular_value double, energy double"


@dataclass(frozen=True)
class PrincipalComponents:
    """Descending positive singular ``values``, the total sum of ``squares``, and ``columns (dim, mean, weights)``.

    ``weights`` holds each column's loadings. Components have unit norm and are signed so the largest loading is positive.
    """

    values: np.ndarray
    squares: float
    columns: Staged

    @classmethod
    def load(cls, version: Version) -> PrincipalComponents:
        return cls(
            np.array(version.notes["singular_values"]),
            version.notes["squares"],
            stage(version.read("columns")),
        )

    def save(self, version: Version) -> None:
        """Write ``columns`` and ``spectrum (component, singular_value, energy)``, where ``energy`` is cumulative."""
        version.notes.update(singular_values=self.values.tolist(), squares=self.squares)
        spectrum = list(
            zip(
                range(1, len(self.values) + 1),
                self.values,
                np.cumsum(self.values**2) / self.squares,
            )
        )
        version.write(
            "spectrum", create_small_table(version.spark, spectrum, SPECTRUM_SCHEMA)
        )
        version.write("columns", self.columns.df)

    def project(self, matrix: DataFrame) -> DataFrame:
        """Project centred rows onto the components as ``(id, vec)``. Columns not seen during fitting are ignored."""
        k = len(self.values)
        if "vec" in matrix.columns and k and fits_broadcast(self.columns):
            return Projection.from_table(self.columns.df).apply(
                matrix.select("id", "vec")
            )
        (projected_mean,) = self.columns.df.agg(
            vector_sum("weights", k, "mean")
        ).first()
        terms = lookup(
            _get_valid_cells(matrix),
            self.columns.select("dim", "weights"),
            "dim",
            "left",
        )
        sums = terms.groupBy("id").agg(
            vector_sum("weights", k, "value").cast("array<double>").alias("vec")
        )
        return sums.selectExpr(
            "id",
            f"zip_with(vec, {array_sql(projected_mean)}, (x, mean) -> nvl(x, 0) - mean) AS vec",
        )


def compute_principal_components(
    matrix: DataFrame, k: int, centered: bool = True, tolerance: float = TOLERANCE
) -> PrincipalComponents:
    """Compute the first ``k`` principal components, or fewer if the rank is lower.

    ``tolerance`` bounds the residual of each component, relative to its squared singular value.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    width = _get_vector_dim(matrix) if "vec" in matrix.columns else None
    if width is not None and width <= WIDEST_IN_ONE_PASS:
        return _compute_single_pass_pca(matrix, k, centered)
    # Multiply dense rows map-side if a block of vectors of the same dimension is small enough to broadcast.
    is_dense = width is not None and fits_broadcast(
        stage_vector_block(matrix, width, block_width(k))
    )
    scatter = (
        _DenseScatter.of(matrix, centered)
        if is_dense
        else _SparseScatter.of(_get_valid_cells(matrix), centered)
    )

    eigenpairs = leading_eigenpairs([scatter], k, tolerance, floor=scatter.noise)
    rank = np.sum(
        eigenpairs.values
        > max(RANK_TOLERANCE**2 * eigenpairs.values.max(initial=0), scatter.noise)
    )
    columns = scatter.column_ids.df.join(eigenpairs.vectors.df, "idx")
    columns = columns.selectExpr(
        "idx AS dim", "mean", f"slice(vec, 1, {rank}) AS weights"
    )
    return PrincipalComponents(
        np.sqrt(eigenpairs.values[:rank]),
        scatter.column_ids.metrics["squares"],
        stage(columns),
    )


def svd(rows: DataFrame, k: int | None = None) -> Svd:
    """Compute singular values and right singular vectors without centring. ``k`` truncates only wide matrices."""
    if k is None or _get_vector_dim(rows) <= WIDEST_IN_ONE_PASS:
        return Summary.of(rows).svd()
    components = compute_principal_components(rows, k, centered=False)
    residual_energy = max(0.0, components.squares - np.sum(components.values**2))
    return Svd(
        components.values,
        Projection.from_table(components.columns.df).matrix,
        residual_energy,
    )


def pca(rows: DataFrame, k: int) -> Projection:
    """Fit the projection of rows onto their first ``k`` principal components."""
    if _get_vector_dim(rows) <= WIDEST_IN_ONE_PASS:
        return Summary.of(rows).principal_components(k)
    return Projection.from_table(compute_principal_components(rows, k).columns.df)


@dataclass(frozen=True)
class _SparseScatter:
    """The scatter matrix of a sparse matrix ``A``, represented implicitly as ``A.T @ A - n * outer(mean, mean)``.

    Both ``factors`` store the means as an extra row, so products are centred without a join.
    ``column_ids`` holds each ``idx`` with its ``mean``, and the total sum of ``squares`` as a metric. Results below
    ``noise`` are indistinguishable from rounding error.
    """

    factors: tuple[SparseMatrix, SparseMatrix]
    column_ids: Staged
    noise: float

    @classmethod
    def of(cls, cells: DataFrame, centered: bool) -> _SparseScatter:
        matrix = SparseMatrix.of(
            cells.groupBy("id", "dim").agg(expr("sum(value) AS value")),
            "id",
            "dim",
            "value",
        )
        n = matrix.row_ids.rows
        mean_sql = f"sum(value) / {n}" if centered else "0D"
        stored_squares_sql = (
            f"count(1) * (var_pop(value) + pow(avg(value) - {mean_sql}, 2))"
        )
        columns = matrix.entries.groupBy(expr("j AS idx")).agg(
            expr(f"{mean_sql} AS mean"),
            expr(
                f"{stored_squares_sql} + ({n} - count(1)) * pow({mean_sql}, 2) AS squares"
            ),
        )
        columns = stage(
            columns,
            squares="nvl(sum(squares), 0)",
            of_means=f"nvl(sum({n} * mean * mean), 0)",
        )
        left = right = matrix
        if centered:
            unused_index = _find_unused_index(matrix.row_ids.df)
            left, right = (
                _append_row(matrix, unused_index, columns.df, value)
                for value in (f"-{n} * mean", "mean")
            )
        return cls(
            (left.transposed, right),
            columns.select("idx", "mean"),
            NOISE * columns.metrics["of_means"],
        )

    def times(self, vectors: DataFrame, width: int) -> DataFrame:
        return multiply_chain(self.factors, vectors, width)


@dataclass(frozen=True)
class _DenseScatter:
    """Dense counterpart of :class:`_SparseScatter`. Each product scans the rows once, centring batches on the fly."""

    rows: DataFrame
    column_ids: Staged
    means: np.ndarray
    noise: float

    @classmethod
    def of(cls, rows: DataFrame, centered: bool) -> _DenseScatter:
        rows = rows.select("vec")
        # Shift by the first row to keep the sums numerically stable for data far from the origin.
        first_row = np.array(rows.first()[0])

        def compute_moments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(first_row), 3))
            for batch in batches:
                block = to_matrix(batch["vec"], len(first_row)) - first_row * centered
                sums += np.transpose(
                    np.broadcast_arrays(
                        len(block), block.sum(axis=0), np.square(block).sum(axis=0)
                    )
                )
            yield pa.record_batch(
                {
                    "idx": np.arange(len(first_row)),
                    "first": first_row,
                    "vec": from_matrix(sums),
                }
            )

        moments = rows.mapInArrow(
            compute_moments, "idx long, first double, vec array<double>"
        ).groupBy("idx", "first")
        columns = moments.agg(vector_sum("vec", 3).alias("sums")).selectExpr(
            "idx",
            f"IF({centered}, first + sums[1] / sums[0], 0) AS mean",
            f"sums[2] - IF({centered}, sums[1] * sums[1] / sums[0], 0) AS squares",
        )
        columns = stage(columns, squares="sum(squares)").select("idx", "mean")
        return cls(
            rows, columns, columns.df.toArrow().sort_by("idx")["mean"].to_numpy(), 0.0
        )

    def times(self, vectors: DataFrame, width: int) -> DataFrame:
        means = self.means
        block = to_matrix(vectors.toArrow().sort_by("idx")["vec"])

        def compute_partial_product(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.zeros(block.shape)
            for batch in batches:
                centred = to_matrix(batch["vec"], len(means)) - means
                total += centred.T @ (centred @ block)
            yield pa.record_batch(
                {"idx": np.arange(len(means)), "vec": from_matrix(total)}
            )

        products = self.rows.mapInArrow(
            compute_partial_product, "idx long, vec array<double>"
        )
        return products.groupBy("idx").agg(vector_sum("vec", width).alias("vec"))


def _find_unused_index(indices: DataFrame) -> int:
    unused = indices.selectExpr("try_add(idx, 1) AS idx").join(
        indices, "idx", "left_anti"
    )
    return unused.selectExpr("nvl(min(idx), 0)").first()[0]


def _append_row(
    matrix: SparseMatrix, index: int, columns: DataFrame, value: str
) -> SparseMatrix:
    """Return the matrix with an extra row holding the SQL expression ``value`` at each ``idx`` of ``columns``."""
    ids = matrix.row_ids
    row = columns.selectExpr(f"{index}L", "idx", value)
    extended_ids = ids.df.union(
        create_small_table(columns.sparkSession, [(index,)], "idx long")
    )
    staged_ids = Staged(
        extended_ids, ids.rows + 1, ids.size + ids.size // max(1, ids.rows)
    )
    return SparseMatrix(matrix.entries.union(row), staged_ids, matrix.column_ids)


def _compute_single_pass_pca(
    rows: DataFrame, k: int, centered: bool
) -> PrincipalComponents:
    summary = Summary.of(rows)
    decomposition = Svd.of(summary.factor[1:, 1:]) if centered else summary.svd()
    # Centring identical rows leaves only rounding error, which must not count towards the rank.
    rank = min(
        k, np.sum(decomposition.values > NOISE * np.linalg.norm(summary.factor[:, 1:]))
    )
    columns = list(
        zip(
            range(len(decomposition.right)),
            summary.mean * centered,
            decomposition.right[..., :rank].tolist(),
        )
    )
    table = stage(create_small_table(rows.sparkSession, columns, COLUMN_SCHEMA))
    return PrincipalComponents(
        decomposition.values[:rank], float(np.sum(decomposition.values**2)), table
    )


def _get_valid_cells(matrix: DataFrame) -> DataFrame:
    cells = matrix_cells(matrix) if "vec" in matrix.columns else matrix
    typed = cells.selectExpr(
        "bigint(id) AS id", "bigint(dim) AS dim", "double(value) AS value"
    )
    return typed.dropna().where(is_finite("value"))


def _get_vector_dim(rows: DataFrame) -> int:
    first_row = rows.selectExpr("size(vec)").first()
    return first_row[0] if first_row else 0
