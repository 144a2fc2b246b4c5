"""64-bit hashes of words and sliding word windows, deterministic across processes."""

from __future__ import annotations

import numpy as np

from tastegrid.functions.arrays import run_positions

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOAD_BYTES = 8
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(LOAD_BYTES + 1)], np.uint64)

ROW_BITS = 16


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Hash ordered pairs element-wise. ``values`` may be any integers."""
    return mix64(hashes * GOLDEN_GAMMA + values.astype(np.uint64, copy=False))


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash slices of any length in eight-byte blocks. ``data`` needs eight bytes of padding after the last slice."""
    blocks = np.ndarray(len(data) - LOAD_BYTES + 1, "<u8", data, strides=(1,))

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return combine_hashes(
            mix64(
                blocks[positions] & LOW_BYTE_MASKS[np.minimum(remaining, LOAD_BYTES)]
            ),
            remaining,
        )

    hashes = hash_blocks(starts, lengths)
    long_slices = np.flatnonzero(lengths > LOAD_BYTES)
    n_extra_blocks = (lengths[long_slices] - 1) // LOAD_BYTES
    slice_ids = np.repeat(long_slices, n_extra_blocks)
    offsets = LOAD_BYTES * (run_positions(n_extra_blocks) + 1)
    np.add.at(
        hashes,
        slice_ids,
        hash_blocks(starts[slice_ids] + offsets, lengths[slice_ids] - offsets),
    )
    return hashes


def window_hashes(hashes: np.ndarray, width: int, current_width: int = 1) -> np.ndarray:
    """Extend sliding-window hashes from ``current_width`` to ``width`` words by repeated doubling."""
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        current_width = current_width + step
    return hashes


def differs_from_previous(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from the previous one. The first entry is always true."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def is_duplicate_sorted(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once in a sorted array."""
    is_first = differs_from_previous(values)
    return ~(is_first & np.roll(is_first, -1))


def count_per_row(
    rows: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted distinct (row, hash truncated to 48 bits) pairs with counts. Row indices must be below 65,536."""
    pairs = np.sort(rows.astype(np.uint64) << (64 - ROW_BITS) | hashes >> ROW_BITS)
    starts = np.flatnonzero(differs_from_previous(pairs))
    distinct = pairs[starts]
    counts = np.diff(starts, append=len(pairs))
    return (
        (distinct >> (64 - ROW_BITS)).astype(np.int64),
        distinct << ROW_BITS >> ROW_BITS,
        counts,
    )
