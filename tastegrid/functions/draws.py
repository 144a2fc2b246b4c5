"""Deterministic random values derived from a seed, a salt and the row's key.

``rand(seed)`` depends on partitioning and row order, so a retried task could produce different values. Hashing
the key is reproducible across clusters and retries. Keys are column names or SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def uniform_int(bound: str | int, seed: int, salt: str, *keys: str) -> Column:
    """Sample a uniform integer in ``0 .. bound - 1``."""
    return expr(f"pmod({_hash_sql(seed, salt, *keys)}, {bound})")


def normal_vector(dim: int, stddev: float, seed: int, salt: str, *keys: str) -> Column:
    """Sample ``dim`` independent zero-mean normal values using the Box-Muller transform."""
    radius, angle = (
        f"(shiftrightunsigned(xxhash64(own, slot, {n}), 12) + 0.5D) / {2**52}D"
        for n in range(2)
    )
    sample_sql = f"{float(stddev)}D * sqrt(-2 * ln({radius})) * cos(2 * pi() * {angle})"
    return expr(
        f"transform(array_repeat({_hash_sql(seed, salt, *keys)}, {dim}), (own, slot) -> {sample_sql})"
    )


def _hash_sql(seed: int, salt: str, *keys: str) -> str:
    return f"xxhash64({seed}L, '{salt}', {', '.join(keys)})"
