"""Executor-side helpers for Arrow/NumPy vector conversion and blockwise arithmetic."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_CELLS = 1 << 18

# Below this fraction of a row's squared norm, a squared distance computed by dot product loses too much precision.
NEAR = 1e-4


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int = -1) -> np.ndarray:
    """Convert a column of equal-length lists to a read-only matrix. ``dim`` is required if the column is empty."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), dim)


def take_matrix(
    vectors: pa.ChunkedArray, row_indices: np.ndarray, dim: int
) -> np.ndarray:
    """Gather distinct rows of a list column into a writable matrix, chunk by chunk to avoid a full extra copy."""
    matrix = np.empty(
        (len(row_indices), dim), vectors.type.value_type.to_pandas_dtype()
    )
    positions = np.full(len(vectors), -1)
    positions[row_indices] = np.arange(len(row_indices))
    for chunk in vectors.chunks:
        chunk_positions, positions = np.split(positions, [len(chunk)])
        matrix[chunk_positions[chunk_positions >= 0]] = to_matrix(
            chunk.filter(chunk_positions >= 0), dim
        )
    return matrix


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, dim = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * dim, matrix.ravel()
    )


def columns(table: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Return the named scalar columns as NumPy arrays."""
    return [table[name].to_numpy(zero_copy_only=False) for name in names]


def row_slices(n_rows: int, width: int) -> Iterator[slice]:
    """Split an ``n_rows`` by ``width`` computation into row slices that fit in the CPU cache."""
    step = max(8, SLICE_CELLS // max(1, width))
    return (slice(start, min(start + step, n_rows)) for start in range(0, n_rows, step))


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances by direct subtraction, so duplicate rows have a distance of exactly 0."""
    total = np.zeros((len(a), len(b)))
    b_columns = np.ascontiguousarray(b.T)
    for rows in row_slices(len(a), 4 * len(b)):
        for a_column, b_column in zip(a[rows].T, b_columns):
            difference = np.subtract.outer(a_column, b_column)
            total[rows] += np.square(difference, out=difference)
    return total


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute pairwise Euclidean distances between rows of ``a`` and ``b``. Fastest when ``b`` has more rows."""
    return np.sqrt(squared_distances(a, b))


def iter_pairwise_distances(
    a: np.ndarray, b: np.ndarray, is_diagonal: bool
) -> Iterator[np.ndarray]:
    """Yield flattened :func:`distances` in row batches. With ``is_diagonal`` (``b`` is ``a``), yield each pair once.

    A single matrix product computes ``|a|^2 - 2 a.b + |b|^2`` on median-centered rows. Where catastrophic
    cancellation occurs, it falls back to direct subtraction, so duplicates still have a distance of exactly 0.
    Other equal distances may differ in their least significant bits.
    """
    origin = np.median(b, axis=0)
    a_sq_norms, b_sq_norms = (np.square(rows - origin).sum(axis=1) for rows in (a, b))
    left = np.column_stack([a_sq_norms, -2 * (a - origin), np.ones(len(a))])
    right = np.ascontiguousarray(
        np.column_stack([np.ones(len(b)), b - origin, b_sq_norms]).T
    )
    for a_slice in row_slices(len(a), 4 * len(b)):
        b_slice = slice(a_slice.stop if is_diagonal else 0, None)
        if is_diagonal:
            yield distances(a[a_slice], a[a_slice])[
                np.triu_indices(a_slice.stop - a_slice.start, 1)
            ]
        with np.errstate(invalid="ignore", over="ignore"):
            dists = left[a_slice] @ right[:, b_slice]
            is_near = ~(dists.min(axis=0) >= NEAR * b_sq_norms[b_slice])
            np.sqrt(dists, out=dists)
        if is_near.any():
            dists[:, is_near] = distances(a[a_slice], b[b_slice][is_near])
        yield dists.ravel()


def lengths(matrix: np.ndarray) -> np.ndarray:
    """Compute the Euclidean norm along the last axis."""
    return np.sqrt(np.einsum("...i,...i->...", matrix, matrix))


def pop_top_n_indices(values: np.ndarray, n: int) -> np.ndarray:
    """Return the column indices of each row's top ``n`` values, padded with -1 once only ``-inf`` remains.

    Ties go to the lowest index. Selected values are overwritten with ``-inf`` in place. For small ``n``, repeated
    scans are much faster than a partial sort.
    """
    rows = np.arange(len(values))
    top_indices = np.empty((len(values), n), np.int64)
    for rank in range(n):
        best = values.argmax(axis=1)
        top_indices[:, rank] = np.where(values[rows, best] > -np.inf, best, -1)
        values[rows, best] = -np.inf
    return top_indices


def run_positions(run_lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``0 .. n - 1`` for each run length ``n``."""
    return np.arange(run_lengths.sum()) - np.repeat(
        np.cumsum(run_lengths) - run_lengths, run_lengths
    )
