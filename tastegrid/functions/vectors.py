"""Expressions over ``array<double>`` columns. Arguments are column names or SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

from tastegrid.functions.arrays import from_matrix, to_matrix

INFINITY = "double('inf')"

# Dot product codegen limits: terms that fit in one generated method, and the maximum number worth unrolling.
TERMS_PER_METHOD = 12
MAX_UNROLLED_TERMS = 128


def is_finite(value: str) -> Column:
    """Check that a value is not null, NaN or infinite. Relies on Spark ordering NaN above infinity."""
    return expr(f"abs({value}) < {INFINITY}")


def is_valid_vector(vec: str, dim: int) -> Column:
    """Check for exactly ``dim`` values, all finite. A null element makes ``array_contains`` null instead of false."""
    return expr(
        f"size({vec}) = {dim} AND NOT array_contains({vec}, double('nan'))"
        f" AND array_max({vec}) < {INFINITY} AND array_min({vec}) > -{INFINITY}"
    )


def dot(a: str, b: str, dim: int) -> Column:
    """Compute the dot product of two ``dim``-dimensional vectors.

    Spark interprets array lambdas element by element, so the terms are unrolled. However, whole-stage codegen
    would put a long sum in a single method too large for the JVM to compile. Evaluating the last terms in a
    lambda makes Spark split the sum into small methods, which is ten times as fast.
    """
    n_unrolled = dim if dim <= TERMS_PER_METHOD else min(dim - 1, MAX_UNROLLED_TERMS)
    terms = [f"{a}[{i}] * {b}[{i}]" for i in range(n_unrolled)]
    if n_unrolled < dim:
        terms.append(
            f"aggregate(sequence({n_unrolled}, {dim - 1}), 0D, (total, i) -> total + {a}[i] * {b}[i])"
        )
    return expr(_sum_sql(terms))


def euclidean_distance(a: str, b: str) -> Column:
    """Compute the Euclidean distance between two vectors. Raises an error if their dimensions differ."""
    sq_dist_sql = f"aggregate(zip_with({a}, {b}, (x, y) -> x - y), 0D, (total, x) -> total + x * x)"
    return expr(
        f"IF(size({a}) != size({b}), raise_error('vectors differ in length'), sqrt({sq_dist_sql}))"
    )


def vector_sum(vec: str, dim: int, weight: str | None = None) -> Column:
    """Aggregate vectors into an element-wise sum, optionally weighted. Uses map-side partial aggregation."""
    factor = f"({weight}) * " if weight else ""
    return expr(f"array({', '.join(f'sum({factor}{vec}[{i}])' for i in range(dim))})")


def quantize_score(score: str) -> Column:
    """Quantize a score to units of 1e-9, so floating-point summation order does not affect tie-breaking."""
    return expr(f"rint({score} * 1e9)")


def array_sql(values: Iterable[float]) -> str:
    """Build the SQL literal for a constant vector."""
    return f"CAST(array({', '.join(f'{float(value)!r}D' for value in values)}) AS array<double>)"


def multiply_by_matrix(
    vec: str, matrix: np.ndarray, origin: np.ndarray | float = 0.0
) -> Column:
    """Compute ``(vec - origin) @ matrix`` for a small matrix. Equal vectors produce bit-identical results."""

    @arrow_udf("array<double>")
    def multiply(vectors: pa.Array) -> pa.Array:
        # Unlike BLAS, einsum gives the same result for a row regardless of its position in the batch.
        return from_matrix(
            np.einsum("ij,jk->ik", to_matrix(vectors, len(matrix)) - origin, matrix)
        )

    return multiply(expr(vec))


def _sum_sql(terms: list[str]) -> str:
    """Build a balanced SQL sum to keep the expression tree shallow."""
    if len(terms) <= 2:
        return " + ".join(terms) or "0D"
    mid = len(terms) // 2
    return f"({_sum_sql(terms[:mid])}) + ({_sum_sql(terms[mid:])})"
