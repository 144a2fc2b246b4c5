"""Exact sums of doubles that support retracting any term without rounding error.

A finite double is an integer (``units``) times a power of two (with exponent ``scale``). Scales are spaced so that
the units fit in 64 bits, and units with the same scale sum exactly as decimals, in any order. Ratings from 0.5 to 10
use two scales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

SCALE_STEP = 8
MANTISSA_BITS = 53
SMALLEST_SCALE = -1074


def to_scaled_units(df: DataFrame, column: str) -> DataFrame:
    """Replace a column of finite values with ``scale`` and ``units`` columns."""
    exponent = (
        f"{SCALE_STEP} * floor(log2(abs({column})) / {SCALE_STEP}) - {MANTISSA_BITS}"
    )
    scaled = df.selectExpr("*", f"int(greatest({exponent}, {SMALLEST_SCALE})) AS scale")
    return scaled.selectExpr(
        f"* EXCEPT ({column})",
        f"CAST(bigint({column} / pow(2, scale)) AS decimal(38, 0)) AS units",
    )


def mean_contribution_sql(count: str) -> str:
    """Build overflow-safe SQL for the contribution of one scale's summed ``units`` to a mean of ``count`` values."""
    return f"double(units / {count}) * pow(2, scale)"
