"""Jobs that decompose matrices and publish the factors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tastegrid.operators.components import compute_principal_components, svd
from tastegrid.operators.decomposition import (
    Projection,
    Summary,
    Svd,
    approximation_errors,
    energy_retained,
)
from tastegrid.operators.matrices import gram_matrix
from tastegrid.operators.pairwise import (
    compare_projections,
    distance_correlation,
    match_ids,
    row_gram_matrix,
)
from tastegrid.operators.sparse import SparseMatrix, deflate_by
from tastegrid.operators.spectral import Eigenpairs, truncated_svd
from tastegrid.plans.staging import create_small_table, stage
from tastegrid.sources.store import VersionedStore, Version, publish_tables

REDUCTION_SCHEMA = "n_matched long, n_only_original long, n_only_reduced long, n_pairs long, correlation double"

# Pairwise tables are limited by disk space rather than run time, so favor a high compression ratio.
PAIR_COMPRESSION = "zstd"


def analyze_matrix(rows: DataFrame, output: str, seed: int = 42) -> Version:
    """Publish a full analysis of a matrix of ``(id, vec)`` rows that is small enough for all-pairs computation.

    The output tables are ``column_gram``, ``row_gram``, the ``eigenvalues`` of both, ``u``, ``singular_values``,
    ``v``, the ``approximations`` and ``pca`` projections for every rank, and a ``summary`` with one row per rank.
    """
    spark = rows.sparkSession
    summary = Summary.of(rows)
    decomposition = summary.svd()
    ranks = range(1, len(decomposition.values) + 1)
    factors = _build_svd_tables(rows, decomposition)
    spectrum = factors["singular_values"].selectExpr(
        "k", "singular_value", "singular_value * singular_value AS eigenvalue", "energy"
    )
    # Both Gram matrices have the same non-zero eigenvalues, but the row Gram matrix has only one eigenvalue per row.
    eigenvalues = spectrum.selectExpr(
        "explode(array('column', 'row')) AS gram", "k", "eigenvalue"
    )
    bases = [decomposition.right[:, :k] for k in ranks]
    return publish_tables(
        output,
        compression=PAIR_COMPRESSION,
        column_gram=gram_matrix(rows),
        row_gram=row_gram_matrix(rows),
        eigenvalues=eigenvalues.where(f"gram = 'column' OR k <= {summary.count}"),
        approximations=_project_all_ranks(
            rows, [basis @ basis.T for basis in bases], 0.0
        ),
        pca=_project_all_ranks(
            rows, [summary.principal_components(k).matrix for k in ranks], summary.mean
        ),
        summary=spectrum.join(compare_projections(rows, summary, ranks, seed), "k"),
        **factors,
    )


def publish_svd(rows: DataFrame, output: str) -> Version:
    """Publish the thin SVD of a tall matrix: ``u`` and ``v`` as ``(id, vec)`` rows, and ``singular_values``."""
    return publish_tables(output, **_build_svd_tables(rows, svd(rows)))


def publish_projection(rows: DataFrame, projection: Projection, output: str) -> Version:
    """Publish the ``projected`` rows, and the ``projection`` so it can be applied to new rows."""
    return publish_tables(
        output,
        projected=projection.apply(rows),
        projection=projection.table(rows.sparkSession),
    )


def reduce_matrix(matrix: DataFrame, k: int, output: str) -> Version:
    """Reduce a matrix of any width, as ``(id, vec)`` rows or ``(id, dim, value)`` cells, to ``k`` principal components.

    Publishes the ``reduced`` rows, the ``spectrum``, and a ``columns`` table of means and principal axes, which
    ``Components.load`` can read to project new rows.
    """
    components = compute_principal_components(matrix, k)
    with VersionedStore(matrix.sparkSession, output).publish() as version:
        components.save(version)
        version.write("reduced", components.project(matrix))
    return version


def compress_vectors(rows: DataFrame, output: str, energy: float = 0.9) -> Version:
    """Publish ``coordinates`` at the smallest rank that retains ``energy``, their ``basis``, and the ``errors``."""
    decomposition = svd(rows)
    k = decomposition.rank_for(energy)
    truncation = decomposition.truncation(k)
    return publish_tables(
        output,
        coordinates=truncation.apply(rows),
        basis=truncation.table(rows.sparkSession),
        errors=approximation_errors(rows, decomposition, k).selectExpr(
            "id", f"{k} AS k", "error"
        ),
    )


def audit_reduction(original: DataFrame, reduced: DataFrame, output: str) -> Version:
    """Publish a ``summary`` of how well a precomputed reduction preserves distances, and the ``unmatched`` ids.

    Each input may contain either ``(id, vec)`` rows or ``(id, dim, value)`` entries.
    """
    count_exprs = {
        side: f"count_if(found_in = '{side}')"
        for side in ("both", "original", "reduced")
    }
    ids = stage(match_ids(original, reduced), **count_exprs)
    metrics = (
        *map(ids.metrics.get, count_exprs),
        ids.metrics["both"] ** 2,
        distance_correlation(original, reduced),
    )
    summary = create_small_table(original.sparkSession, [metrics], REDUCTION_SCHEMA)
    return publish_tables(
        output, summary=summary, unmatched=ids.df.where("found_in != 'both'")
    )


def publish_deflation(matrix: SparseMatrix, vector: DataFrame, output: str) -> Version:
    """Deflate a symmetric matrix by an ``(idx, entry)`` vector, and publish its stored ``cells``.

    All other cells can be derived from the unit ``vector`` and the ``quotient`` in the version metadata.
    """
    cells, quotient, unit_vector = deflate_by(matrix, vector)
    with VersionedStore(vector.sparkSession, output).publish(
        quotient=quotient
    ) as version:
        version.write("vector", unit_vector)
        version.write("cells", cells.withColumn("quotient", lit(quotient)))
    return version


def publish_eigenpairs(eigenpairs: Eigenpairs, output: str) -> Version:
    """Publish the ``vectors``, and a ``report`` of eigenvalues, iteration counts and convergence status."""
    return publish_tables(
        output, vectors=eigenpairs.entries(), report=eigenpairs.report()
    )


def publish_rating_svd(utility: DataFrame, k: int, output: str) -> Version:
    """Publish the centered rating matrix's leading ``singular_values``, ``user_factors`` and ``item_factors``."""
    factors = truncated_svd(
        SparseMatrix.of(utility, "user_id", "item_id", "centered"), k
    )
    values = create_small_table(
        utility.sparkSession,
        list(enumerate(factors.values, 1)),
        "component int, singular_value double",
    )
    return publish_tables(
        output,
        singular_values=values,
        user_factors=factors.left.df.withColumnRenamed("idx", "user_id"),
        item_factors=factors.right.df.withColumnRenamed("idx", "item_id"),
    )


def _build_svd_tables(rows: DataFrame, decomposition: Svd) -> dict[str, DataFrame]:
    spark = rows.sparkSession
    return {
        "u": decomposition.left_vectors(rows),
        "singular_values": energy_retained(spark, decomposition),
        "v": create_small_table(
            spark,
            list(enumerate(decomposition.right.tolist())),
            "id long, vec array<double>",
        ),
    }


def _project_all_ranks(
    rows: DataFrame, projections: list[np.ndarray], origin: np.ndarray | float
) -> DataFrame:
    """Apply all projection matrices in one pass and return ``(id, k, vec)``, with ``k`` the 1-based matrix index."""
    if not projections:
        return rows.selectExpr("id", "0 AS k", "vec").limit(0)
    widths = [matrix.shape[1] for matrix in projections]
    stack_args = [
        f"{k}, slice(vec, {sum(widths[: k - 1]) + 1}, {width})"
        for k, width in enumerate(widths, 1)
    ]
    concatenated = Projection(np.hstack(projections), origin).apply(rows)
    return concatenated.selectExpr(
        "id", f"stack({len(projections)}, {', '.join(stack_args)}) AS (k, vec)"
    )
