"""DartMinHash signatures (Christiani, 2020) of word shingles weighted by their counts.

Each shingle has a strip of the weight-rank plane, where darts are generated by a Poisson process seeded with
the shingle's hash. A text covers each strip up to that shingle's weight. Each dart maps to one signature
coordinate, which keeps the lowest-ranked covered dart. Two texts match in a coordinate with probability equal
to their weighted Jaccard similarity. Only low-ranked darts are generated, so a signature of ``k`` coordinates
costs the text's total weight plus ``k log k``, not their product.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from tastegrid.functions.arrays import run_positions
from tastegrid.llm.hashing import combine_hashes, count_per_row, window_hashes
from tastegrid.llm.texts import CASE_FOLD_TABLE, Words, counts_to_offsets

# CDF of the number of darts in a unit-area cell, scaled to the 64-bit hash range.
POISSON_CDF_THRESHOLDS = (
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(14)]) * 2.0**64
).astype(np.uint64)

# A dart's low bits select its coordinate. The signature drops them to fit the integer part of the rank.
COORDINATE_BITS = 20
EMPTY = np.iinfo(np.uint64).max


def hash_weighted_shingles(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a row index and region hash per unit of weight: a shingle occurring three times covers three regions.

    The Jaccard similarity of two texts' regions equals the weighted Jaccard similarity of their shingles. A text
    with fewer than ``width`` words is padded to one shingle.
    """
    words = Words.of(texts, CASE_FOLD_TABLE)
    padded_lengths = np.maximum(words.counts, width)
    padded = np.zeros(padded_lengths.sum(), np.uint64)
    padded[
        np.repeat(counts_to_offsets(padded_lengths)[:-1], words.counts)
        + run_positions(words.counts)
    ] = words.hashes()
    shingles = window_hashes(padded, width)
    rows = np.repeat(np.arange(len(padded_lengths)), padded_lengths)
    valid_windows = np.flatnonzero(rows[: len(shingles)] == rows[width - 1 :])
    rows, shingles, weights = count_per_row(
        rows[valid_windows], shingles[valid_windows]
    )
    return np.repeat(rows, weights), combine_hashes(
        np.repeat(shingles, weights), run_positions(weights)
    )


def compute_signatures(rows: np.ndarray, regions: np.ndarray, k: int) -> np.ndarray:
    """Return a signature of ``k`` darts per row, scanning cells in rank order until every coordinate is filled."""
    weights = np.bincount(rows)
    signatures = np.full((len(weights), k), EMPTY, np.uint64)
    rank_offsets = np.zeros(len(weights), np.int64)
    target_darts = math.ceil(k * math.log(k + 1))
    while len(rows):
        n_ranks = -(-target_darts // weights)
        cell_row = np.repeat(rows, n_ranks[rows])
        cell_rank = run_positions(n_ranks[rows])
        cell_rank += rank_offsets[cell_row]
        cells = combine_hashes(np.repeat(regions, n_ranks[rows]), cell_rank)
        for dart_index, threshold in enumerate(POISSON_CDF_THRESHOLDS):
            hits = np.flatnonzero(cells >= threshold)
            cells = cells[hits]
            cell_row = cell_row[hits]
            cell_rank = cell_rank[hits]
            darts = combine_hashes(cells, np.array([dart_index]))
            coordinate = (
                (darts & (1 << COORDINATE_BITS) - 1) * k >> COORDINATE_BITS
            ).view(np.int64)
            rank = (
                cell_rank.view(np.uint64) << (64 - COORDINATE_BITS)
                | darts >> COORDINATE_BITS
            )
            np.minimum.at(signatures.ravel(), cell_row * k + coordinate, rank)
        incomplete = (signatures == EMPTY).any(axis=1)[rows]
        rows = rows[incomplete]
        regions = regions[incomplete]
        rank_offsets = rank_offsets + n_ranks
        target_darts = 2 * k
    return signatures
