"""Tall-and-skinny matrices stored as DataFrames of dense ``(id, vec)`` rows or sparse ``(id, dim, value)`` entries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from tastegrid.functions.arrays import to_matrix
from tastegrid.functions.vectors import is_valid_vector


def valid_rows(
    df: DataFrame, id_column: str, dim: int, vec_column: str = "vec"
) -> DataFrame:
    """Return ``(id, vec)`` for rows with exactly ``dim`` finite values, casting ``vec`` to double precision."""
    valid_df = df.where(is_valid_vector(vec_column, dim))
    return valid_df.selectExpr(
        f"bigint({id_column}) AS id", f"CAST({vec_column} AS array<double>) AS vec"
    )


def infer_vector_dim(df: DataFrame, vec_column: str = "vec") -> int:
    """Return the most common length among non-empty vectors, or 1 if there are none."""
    counts = (
        df.selectExpr(f"array_size({vec_column}) AS length")
        .where("length > 0")
        .groupBy("length")
        .count()
    )
    most_common = counts.orderBy(desc("count"), "length").first()
    return most_common["length"] if most_common else 1


def matrix_cells(rows: DataFrame) -> DataFrame:
    """Explode dense rows into one ``(id, dim, value)`` row per cell."""
    return rows.selectExpr("id", "posexplode(vec) AS (dim, value)")


def matrix_entries(rows: DataFrame) -> DataFrame:
    """Convert dense rows to sparse ``(id, dim, value)`` entries, dropping zeros."""
    return matrix_cells(rows).where("value != 0")


def matrix_rows(
    entries: DataFrame, dim: int, ids: DataFrame | None = None
) -> DataFrame:
    """Convert sparse entries to dense rows with an ``n_entries`` count; the inverse of :func:`matrix_entries`.

    If ``ids`` is given, the result has a row for exactly those ids.
    """
    grouped = entries.where(f"dim BETWEEN 0 AND {dim - 1}").groupBy("id")
    cells = grouped.agg(
        expr("sort_array(collect_list(struct(int(dim) AS dim, value))) AS cells")
    )
    if ids is not None:
        cells = ids.join(cells, "id", "left").selectExpr(
            "id", "coalesce(cells, array()) AS cells"
        )
    # Left-pad each value with zeros to fill the gap after the previous entry.
    padded_values = """transform(cells, (cell, n) ->
        array_append(array_repeat(0D, cell.dim - coalesce(get(cells, n - 1).dim, -1) - 1), cell.value))"""
    trailing_zeros = (
        f"array_repeat(0D, {dim - 1} - coalesce(try_element_at(cells, -1).dim, -1))"
    )
    return cells.selectExpr(
        "id",
        "size(cells) AS n_entries",
        f"flatten({padded_values}) || {trailing_zeros} AS vec",
    )


def gram_matrix(rows: DataFrame) -> DataFrame:
    """Compute the Gram matrix ``A.T @ A`` as ``(i, j, value)`` by summing one partial product per partition."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (to_matrix(batch["vec"]) for batch in batches if batch.num_rows)
        gram = sum(block.T @ block for block in blocks)
        if np.ndim(gram):
            i, j = np.indices(gram.shape, np.int32)
            yield pa.record_batch(
                {"i": i.ravel(), "j": j.ravel(), "value": gram.ravel()}
            )

    partials = rows.select("vec").mapInArrow(
        compute_partial_gram, "i int, j int, value double"
    )
    return partials.groupBy("i", "j").agg(expr("sum(value) AS value"))
