"""Multiply a sparse matrix, partitioned into row bands, by vectors that are too large to broadcast.

Each task loads one band and streams the vectors in batches (see ``plans.blocks``). It aggregates its rows locally,
so a product shuffles one record per matrix row, whereas a join on the column index shuffles nearly one per entry.
In a chain of products, only the last requires a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tastegrid.functions.arrays import (
    columns,
    from_matrix,
    row_slices,
    run_positions,
    to_matrix,
)
from tastegrid.functions.vectors import vector_sum
from tastegrid.plans.blocks import Blocks, block_counts, map_blocks, map_to_blocks
from tastegrid.plans.joins import find_hot_keys, add_salt
from tastegrid.plans.limits import get_broadcast_threshold
from tastegrid.plans.staging import Staged
from tastegrid.plans.tiles import block_id_expr

# Number of band entries that use as much memory as one row's sums.
ENTRIES_PER_ROW = 3

# Above this multiple of the broadcast threshold, reading the vectors for every band costs more than a join by column.
MAX_BROADCASTS = 16


def can_multiply_by_bands(entries: DataFrame, vectors: Staged) -> bool:
    """Return whether ids are 64-bit and the ``(j, vec)`` table is small enough to scan per ``(i, j, value)`` band."""
    id_types = {
        dtype
        for df in (entries, vectors.df)
        for name, dtype in df.dtypes
        if name in ("i", "j")
    }
    return id_types == {
        "bigint"
    } and vectors.size <= MAX_BROADCASTS * get_broadcast_threshold(entries.sparkSession)


def write_bands(entries: DataFrame, n_rows: int) -> Blocks:
    """Write the entries in bands of bounded size, sorted by column. Hot row keys are salted across several bands."""
    valid_entries = entries.where("j IS NOT NULL").selectExpr(
        "i", "j", "nvl(value, 0D) AS value"
    )
    n_bands, _ = block_counts(
        entries.sparkSession, max(n_rows, valid_entries.count() // ENTRIES_PER_ROW), 0
    )
    salted = add_salt(valid_entries, "i", find_hot_keys(valid_entries, "i"))
    banded = salted.selectExpr(
        "i",
        "j",
        "value",
        f"int(({block_id_expr('i', n_bands)} + _salt) % {n_bands}) AS band",
    )
    return Blocks.store(banded, "band", n_bands, "j")


def band_products(
    factors: Sequence[Blocks], vectors: DataFrame, width: int, n_partitions: int
) -> DataFrame:
    """Multiply a chain of matrices by ``(j, vec)`` rows, returning ``(idx, vec)`` for rows with a matching vector."""
    values_sql = ", ".join(f"nvl(double(vec[{n}]), 0D)" for n in range(width))
    multiply = partial(_multiply_band, width=width)
    vector_blocks = Blocks.single_run(
        vectors.where("j IS NOT NULL").selectExpr(
            "j AS idx", f"array({values_sql}) AS vec"
        )
    )
    # Partial sums for hot keys are left unmerged, since the next product aggregates them anyway.
    for bands in reversed(factors[1:]):
        vector_blocks = map_to_blocks(bands, vector_blocks, multiply)
    sums = map_blocks(
        factors[0], vector_blocks, multiply, "idx long, vec array<double>"
    )
    return (
        sums.repartition(n_partitions, "idx")
        .groupBy("idx")
        .agg(vector_sum("vec", width).alias("vec"))
    )


def _multiply_band(
    band: pa.Table, run: Iterator[pa.Table], width: int
) -> Iterator[dict]:
    encoded = band["i"].combine_chunks().dictionary_encode(null_encoding="encode")
    rows, (band_columns, values) = encoded.indices.to_numpy(), columns(
        band, "j", "value"
    )
    sums = np.zeros((len(encoded.dictionary), width))
    has_match = np.zeros(len(encoded.dictionary), bool)
    offsets = np.flatnonzero(np.r_[True, band_columns[1:] != band_columns[:-1], True])
    column_index = pd.Index(band_columns[offsets[:-1]])
    sizes = np.diff(offsets)
    for block in run:
        (indices,), vectors = columns(block, "idx"), to_matrix(block["vec"])
        positions = column_index.get_indexer(indices)
        matched = np.flatnonzero(positions >= 0)
        order = matched[np.argsort(positions[matched])]
        starts = offsets[positions[order]]
        counts = sizes[positions[order]]
        vector_idx = np.repeat(order, counts)
        entry_idx = np.repeat(starts, counts) + run_positions(counts)
        for chunk in row_slices(len(entry_idx), width):
            row_idx = rows[entry_idx[chunk]].astype(np.int64)
            terms = values[entry_idx[chunk], None] * vectors[vector_idx[chunk]]
            np.add.at(
                sums.ravel(),
                (row_idx[:, None] * width + np.arange(width)).ravel(),
                terms.ravel(),
            )
            has_match[row_idx] = True
    for chunk in row_slices(len(sums), width):
        yield {
            "idx": encoded.dictionary[chunk].filter(has_match[chunk]),
            "vec": from_matrix(sums[chunk][has_match[chunk]]),
        }
