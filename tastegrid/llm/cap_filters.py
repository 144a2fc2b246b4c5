"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a vector passes it if their inner product exceeds a threshold (the cap height). A code's
directions are all concatenations of one codeword from each of four small random codebooks. This gives billions of
filters, but the few that a vector passes can be enumerated from its inner products with the codewords alone.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

from tastegrid.functions.arrays import row_slices
from tastegrid.llm.embeddings import normalize_rows

BLOCKS = 4
BLOCK_WIDTH = 16
WIDTH = BLOCKS * BLOCK_WIDTH

# With this many filters per input vector, unrelated vectors rarely collide.
FILTERS_PER_VECTOR = 8192
CALIBRATION_PAIRS = 10_000

# The filters that a point passes form clusters that differ in one codeword. Using more codes, with a threshold that
# few points reach in any single code, therefore finds the same pairs with shorter filter lists.
FRACTION_ABOVE_HEIGHT = 0.1


@dataclass(frozen=True)
class CapFilters:
    """Filters from ``codes`` independent product codes, with ``words`` codewords per codebook and a cap ``height``."""

    words: int
    height: float
    codes: int
    seed: int

    @classmethod
    def designed(
        cls, n_vectors: int, cosine: float, max_miss_rate: float, seed: int
    ) -> CapFilters:
        """Calibrate filters so that a pair at ``cosine`` shares none with probability at most ``max_miss_rate``.

        Each code randomly rotates the vectors, so this probability is independent of the data and the recall of a
        single code can be estimated on random pairs.
        """
        single_code = cls(
            math.ceil((FILTERS_PER_VECTOR * max(1, n_vectors)) ** (1 / BLOCKS)),
            1.0,
            1,
            seed,
        )
        left, noise = np.random.default_rng(seed).standard_normal(
            (2, CALIBRATION_PAIRS, WIDTH)
        )
        left, right = normalize_rows(left), normalize_rows(
            cosine * left + math.sqrt(1 - cosine**2) * noise
        )
        single_code = replace(
            single_code,
            height=float(
                np.quantile(
                    _max_inner_products(left, single_code.codebooks(0)),
                    1 - FRACTION_ABOVE_HEIGHT,
                )
            ),
        )
        collisions = set(zip(*single_code.decode(left, 0))) & set(
            zip(*single_code.decode(right, 0))
        )
        n_matched = len({row for row, _ in collisions})
        min_recall = (
            n_matched - 2 * math.sqrt(n_matched * (1 - n_matched / CALIBRATION_PAIRS))
        ) / (CALIBRATION_PAIRS + 1)
        if min_recall <= 0:
            raise ValueError(f"a cosine of {cosine} is too low for these filters")
        return replace(
            single_code,
            codes=math.ceil(math.log(max_miss_rate) / math.log1p(-min_recall)),
        )

    def codebooks(self, code: int) -> np.ndarray:
        """Return codebooks of shape ``(BLOCKS, words, BLOCK_WIDTH)``, scaled so every concatenation has unit norm."""
        codewords = np.random.default_rng([self.seed, code, 1]).standard_normal(
            (BLOCKS, self.words, BLOCK_WIDTH)
        )
        return normalize_rows(codewords) / math.sqrt(BLOCKS)

    def turn(self, code: int, dim: int) -> np.ndarray:
        """Return a random projection matrix from ``dim`` to ``WIDTH`` dimensions, with orthonormal rows or columns."""
        gaussian = np.random.default_rng([self.seed, code, 2]).standard_normal(
            (max(dim, WIDTH), min(dim, WIDTH))
        )
        basis = np.linalg.qr(gaussian).Q.astype(np.float32)
        return basis if dim >= WIDTH else basis.T

    def passed(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and filter id of every match across all codes, for unit vectors of any dimension."""
        rows = []
        filter_ids = []
        vectors = vectors.astype(np.float32)
        for code in range(self.codes):
            row_idx, filter_idx = self.decode(
                normalize_rows(vectors @ self.turn(code, vectors.shape[1])), code
            )
            rows.append(row_idx)
            filter_ids.append(filter_idx * self.codes + code)
        return np.concatenate(rows), np.concatenate(filter_ids)

    def decode(self, points: np.ndarray, code: int) -> tuple[np.ndarray, np.ndarray]:
        """List-decode one code, returning the row and filter indices whose inner product is at least ``height``.

        A codeword prefix is extended only if the best codewords of the remaining blocks can still reach the
        threshold, so no work is spent on filters that do not match.
        """
        codebooks = self.codebooks(code).astype(points.dtype)
        matching_rows = np.flatnonzero(
            _max_inner_products(points, codebooks) >= self.height
        )
        rows = [matching_rows[:0]]
        filter_indices = [matching_rows[:0]]
        for batch in row_slices(len(matching_rows), BLOCKS * self.words):
            scores = _block_scores(points[matching_rows[batch]], codebooks).transpose(
                0, 2, 1
            )
            max_scores = scores.max(axis=2)
            slack = max_scores.sum(axis=0) - self.height
            row_idx = np.arange(len(slack))
            filter_idx = np.zeros(len(slack), np.int64)
            for score_gap in max_scores[:, :, None] - scores:
                prefix_idx, word_idx = np.nonzero(score_gap[row_idx] <= slack[:, None])
                row_idx = row_idx[prefix_idx]
                filter_idx = filter_idx[prefix_idx] * self.words + word_idx
                slack = slack[prefix_idx] - score_gap[row_idx, word_idx]
            rows.append(matching_rows[batch][row_idx])
            filter_indices.append(filter_idx)
        return np.concatenate(rows), np.concatenate(filter_indices)


def _max_inner_products(points: np.ndarray, codebooks: np.ndarray) -> np.ndarray:
    """Return each point's maximum inner product over all filter directions."""
    batches = row_slices(len(points), BLOCKS * codebooks.shape[1])
    return np.concatenate(
        [
            _block_scores(points[batch], codebooks).max(axis=1).sum(axis=0)
            for batch in batches
        ]
    )


def _block_scores(points: np.ndarray, codebooks: np.ndarray) -> np.ndarray:
    """Return inner products indexed by block, codeword and point."""
    return codebooks @ points.T.reshape(BLOCKS, BLOCK_WIDTH, -1)
