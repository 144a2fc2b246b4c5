"""Binary codes from iterative quantization (Gong and Lazebnik, 2011), and multi-index hashing over a shard of codes
(Norouzi, Punjani and Fleet, 2012)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tastegrid.functions.arrays import run_positions
from tastegrid.llm.embeddings import orthonormalize

BITS = 64
ROTATION_ITERATIONS = 30
SHORTEST_SUBSTRING, LONGEST_SUBSTRING = 8, 16


@dataclass(frozen=True)
class Quantizer:
    """Encodes a centred vector as the signs of its principal components, rotated to minimize quantization error."""

    center: np.ndarray
    projection: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, seed: int) -> Quantizer:
        center = sample.mean(axis=0)
        _, axes = np.linalg.eigh((sample - center).T @ (sample - center))
        components = (sample - center) @ axes[:, -BITS:]
        rotation = orthonormalize(
            np.random.default_rng(seed).standard_normal((components.shape[1], BITS))
        )
        for _ in range(ROTATION_ITERATIONS):
            rotation = orthonormalize(components.T @ np.sign(components @ rotation))
        return cls(center, axes[:, -BITS:] @ rotation)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Encode vectors, falling back to fixed random hyperplanes if their dimension differs from the sample's."""
        if vectors.shape[1] == len(self.center):
            projected = (vectors - self.center) @ self.projection
        else:
            projected = vectors @ np.random.default_rng(
                vectors.shape[1]
            ).standard_normal((vectors.shape[1], BITS))
        return np.packbits(projected > 0, axis=1).view(np.int64).ravel()


class SubstringTables:
    """Finds every code within a Hamming ``radius`` of a query.

    Codes are split into substrings of about ``log2(len(codes))`` bits, with one table per substring, and
    ``radius + 1`` is divided into per-table thresholds. By the pigeonhole principle, a code within the radius has
    a substring distance below the threshold in at least one table, so probing those buckets finds every match.
    """

    def __init__(self, codes: np.ndarray, radius: int) -> None:
        self._radius = radius
        substring_bits = min(
            max(math.log2(max(1, len(codes))), SHORTEST_SUBSTRING), LONGEST_SUBSTRING
        )
        n_tables = math.ceil(BITS / substring_bits)
        self._tables = []
        for table_index, (low, high) in enumerate(
            pairwise(BITS * n // n_tables for n in range(n_tables + 1))
        ):
            threshold = (radius + n_tables - table_index) // n_tables
            values = np.arange(1 << (high - low))
            substrings = codes >> low & values[-1]
            sizes = np.bincount(substrings, minlength=len(values))
            order = np.argsort(substrings, kind="stable")
            flip_masks = values[np.bitwise_count(values) < threshold]
            self._tables.append(
                (low, flip_masks, np.cumsum(sizes) - sizes, sizes, order, codes[order])
            )

    def within(self, query: int) -> np.ndarray:
        """Return the indices of the codes within the radius, in ascending order."""
        matches = []
        for low, flip_masks, starts, sizes, indices, codes in self._tables:
            buckets = flip_masks ^ (query >> low & len(sizes) - 1)
            entries = np.repeat(starts[buckets], sizes[buckets]) + run_positions(
                sizes[buckets]
            )
            matches.append(
                indices[
                    entries[hamming_distance(codes[entries], query) <= self._radius]
                ]
            )
        matches = np.sort(np.concatenate(matches))
        return matches[np.diff(matches, prepend=-1) > 0]


def hamming_distance(a: np.ndarray, b: np.ndarray | int) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))
