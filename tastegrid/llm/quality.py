"""Document quality scoring with gradient-boosted trees over document-level text statistics."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tastegrid.functions.arrays import from_matrix, to_matrix
from tastegrid.llm.boosting import BoostingSettings, Forest, fit_forest
from tastegrid.llm.examples import collect_examples, prior_logit, sigmoid
from tastegrid.llm.hashing import (
    differs_from_previous,
    count_per_row,
    mix64,
    window_hashes,
)
from tastegrid.llm.texts import VERBATIM_TABLE, Words, flatten_bytes

BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "non_ascii": bytes(range(128, 256)),
    "line_breaks": b"\n",
    "pauses": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+<=>@[\\]^_`{|}~",
}

STATISTICS = (
    *BYTE_CLASSES,
    "byte_entropy",
    "log_words",
    "word_length",
    "word_length_spread",
    "long_words",
    "letterless_words",
    "distinct_words",
    "top_word",
    "stutter",
    "repeated_pairs",
    "repeated_phrases",
    "repeated_lines",
)

# Without labels, documents are assumed to be good.
GOOD_QUALITY_PRIOR = 0.9


@dataclass(frozen=True)
class QualityModel:
    forest: Forest

    def scores(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self.forest.logits(text_statistics(texts)))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    settings: BoostingSettings = BoostingSettings(),
) -> QualityModel:
    """Fit a model to ``(doc_id, label)``, where 1 is good, on a uniform sample of at most ``max_rows`` documents.

    All features are zero for null and empty texts. With a single class, no labels or an empty table, every text
    gets the same score. Ties between splits are broken by feature order, then by lowest threshold. Other columns
    are not read. Processing a long text takes tens of times its size in memory.
    """
    features, targets = collect_examples(
        docs,
        labels,
        lambda texts: from_matrix(text_statistics(texts)),
        "float",
        max_rows,
        max_rows * len(STATISTICS),
    )
    feature_matrix = to_matrix(features, len(STATISTICS))
    return QualityModel(
        fit_forest(
            feature_matrix, targets, prior_logit(targets, GOOD_QUALITY_PRIOR), settings
        )
    )


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text. Most are ratios, so they do not grow with text length."""
    features = {**_byte_statistics(texts), **_word_statistics(texts)}
    return np.column_stack([features[name] for name in STATISTICS]).astype(np.float32)


def _byte_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = flatten_bytes(texts)
    bins = np.repeat(256 * np.arange(len(texts)), np.diff(offsets)) + data
    freqs = (
        np.bincount(bins, minlength=256 * len(texts)).reshape(-1, 256)
        / np.maximum(np.diff(offsets), 1)[:, None]
    )
    return {
        **{
            name: freqs[:, list(byte_values)].sum(axis=1)
            for name, byte_values in BYTE_CLASSES.items()
        },
        "byte_entropy": -(freqs * np.log2(np.where(freqs > 0, freqs, 1))).sum(axis=1),
    }


def _word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words.of(texts, VERBATIM_TABLE)
    rows, hashes = words.rows(), words.hashes()

    def average_per_word(
        row_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(row_indices, weights, len(texts)) / np.maximum(
            words.counts, 1
        )

    def duplicate_ngram_fraction(n: int) -> np.ndarray:
        ngrams = window_hashes(hashes, n)
        valid_starts = np.flatnonzero(rows[: len(ngrams)] == rows[n - 1 :])
        row_indices, _, counts = count_per_row(rows[valid_starts], ngrams[valid_starts])
        return average_per_word(row_indices, counts - 1)

    row_indices, _, counts = count_per_row(rows, hashes)
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, row_indices, counts)
    mean_length = average_per_word(rows, words.lengths)
    first_byte = words.data[words.starts] | 0x20
    return {
        "log_words": np.log1p(words.counts),
        "word_length": mean_length,
        "word_length_spread": np.sqrt(
            average_per_word(rows, np.square(words.lengths - mean_length[rows]))
        ),
        "long_words": average_per_word(rows[words.lengths > 24]),
        "letterless_words": average_per_word(
            rows[(first_byte < ord("a")) | (first_byte > ord("z")) & (first_byte < 128)]
        ),
        "distinct_words": average_per_word(row_indices),
        "top_word": np.maximum(top_word_counts - 1, 0) / np.maximum(words.counts, 1),
        "stutter": average_per_word(
            rows[~differs_from_previous(rows) & ~differs_from_previous(hashes)]
        ),
        "repeated_pairs": duplicate_ngram_fraction(2),
        "repeated_phrases": duplicate_ngram_fraction(5),
        "repeated_lines": _duplicate_line_fraction(
            texts, words.starts - rows, rows, hashes
        ),
    }


def _duplicate_line_fraction(
    texts: pa.Array, starts: np.ndarray, rows: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Return the fraction of each text's lines that contain the same words as an earlier line."""
    is_line_start = np.append(differs_from_previous(rows), True)
    is_line_start[
        np.searchsorted(starts, np.flatnonzero(flatten_bytes(texts)[0] == ord("\n")))
    ] = True
    line_starts = np.flatnonzero(is_line_start[:-1])
    row_indices, _, counts = count_per_row(
        rows[line_starts], mix64(np.add.reduceat(hashes, line_starts))
    )
    return np.bincount(row_indices, counts - 1, len(texts)) / np.maximum(
        np.bincount(row_indices, counts, len(texts)), 1
    )
