"""Validate and normalize embeddings for cosine similarity."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tastegrid.functions.arrays import lengths, to_matrix
from tastegrid.functions.vectors import INFINITY

# Arrays with a null element are rejected too, because ``array_contains`` returns null for them.
IS_FINITE_NONZERO = f"""NOT array_contains(vec, double('nan')) AND array_max(vec) < {INFINITY}
                    AND array_min(vec) > -{INFINITY} AND (array_max(vec) > 0 OR array_min(vec) < 0)"""


def select_valid_vectors(
    embeddings: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Select ``id``, ``vec`` and ``extra_cols`` from rows with a ``vec_id`` and a finite, non-zero ``embedding``.

    Valid rows are deduplicated by ID, keeping the lexicographically smallest vector.
    """
    vec_type = (
        "array<float>"
        if dict(embeddings.dtypes)["embedding"] == "array<float>"
        else "array<double>"
    )
    vectors = embeddings.selectExpr(
        "bigint(vec_id) AS id", f"CAST(embedding AS {vec_type}) AS vec", *extra_cols
    )
    valid_vectors = vectors.where(f"id IS NOT NULL AND {IS_FINITE_NONZERO}")
    return (
        valid_vectors.groupBy("id")
        .agg(F.min(struct("vec", *extra_cols)).alias("first"))
        .select("id", "first.*")
    )


def to_unit_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors of equal dimension to float64 unit rows, rescaling first to avoid overflow and underflow."""
    matrix = to_matrix(vectors).astype(np.float64)
    return normalize_rows(matrix / np.abs(matrix).max(axis=1, keepdims=True))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / lengths(matrix)[..., None]


def orthonormalize(matrix: np.ndarray) -> np.ndarray:
    """Return the nearest matrix with orthonormal rows or columns, whichever are fewer."""
    u, _, vh = np.linalg.svd(matrix, full_matrices=False)
    return u @ vh
