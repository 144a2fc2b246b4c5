"""Exact substring deduplication: remove passages that occur in an earlier document, found by window doubling.

A window can repeat only if both its halves do. The first level therefore finds short windows shared between
documents, and each later level checks only windows whose halves both matched at the previous level. For 50-word
passages, the window lengths are 13, 26 and 50. A document is pruned as soon as it has no matching windows. Only
hashes are passed between levels, and all levels reuse a single shuffle of the texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tastegrid.llm.hashing import window_hashes
from tastegrid.llm.shared_keys import Entries, KeyExchange
from tastegrid.llm.texts import (
    VERBATIM_TABLE,
    Words,
    to_binary_column,
    flatten_bytes,
    map_chunks,
    counts_to_offsets,
    restore_rewritten_documents,
    nest_extra_columns,
)
from tastegrid.plans.limits import num_chunks

WINDOW = 50
DOUBLINGS = 2
TYPICAL_WORD_BYTES = 6


def remove_repeated_spans(
    docs: DataFrame, window: int = WINDOW, doublings: int = DOUBLINGS
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Returns one row per input row with ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed`` and the other
    columns in the ``rest`` struct. Words are split on ASCII whitespace and compared verbatim; windows are compared
    by 64-bit hash. A word is removed with its trailing whitespace, and everything else is preserved. Windows are
    matched against the original texts, not the deduplicated ones. ``doublings`` affects performance only.

    Null, empty and short texts pass through unchanged. Rows with the same ``doc_id`` are not deduplicated against
    each other, and rows with a null ``doc_id`` are excluded from matching. Empty input returns no rows. A long
    text needs tens of times its size in memory.
    """
    if window < 1 or doublings < 0:
        raise ValueError("window must be positive and doublings not negative")
    min_length = num_chunks(window, 2**doublings)
    lengths = sorted(
        {min(window, min_length << level) for level in range(doublings + 1)}
    )

    # Keep the join key non-nullable so that no join pushes a filter below the shuffle they all reuse.
    texts = nest_extra_columns(docs).selectExpr(
        "*", "coalesce(doc_id, xxhash64(text)) AS owner"
    )
    n_bytes = texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    exchange = KeyExchange.covering(docs.sparkSession, n_bytes // TYPICAL_WORD_BYTES)
    prefilter = replace(exchange, sent=np.uint32, reported=np.uint16)
    verifier = replace(exchange, spare_first=True)

    candidates = texts
    for level in range(1, len(lengths)):
        matches = prefilter.shared(
            candidates,
            partial(_candidate_windows, lengths=lengths[:level], sieve=prefilter),
        )
        candidates = texts.join(matches, "owner")
    duplicates = verifier.shared(
        candidates, partial(_candidate_windows, lengths=lengths, sieve=prefilter)
    )

    schema = StructType.fromDDL(
        "doc_id long, text string, n_words long, n_removed long"
    ).add(texts.schema["rest"])
    return map_chunks(
        texts.join(duplicates, "owner", "left"),
        partial(_remove_chunk_repeats, lengths=lengths, decider=verifier),
        schema,
    )


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Apply :func:`remove_repeated_spans`, drop documents that lost every word and restore the input columns."""
    return restore_rewritten_documents(
        docs,
        remove_repeated_spans(docs, window).where(
            "n_removed = 0 OR n_removed < n_words"
        ),
    )


def _compute_windows(
    words: Words, lengths: Sequence[int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash of each ``lengths[-1]``-word window, and whether it lies within one text."""
    hashes = words.hashes()
    rows = words.rows()
    current_length = 1
    for length in lengths:
        hashes = window_hashes(hashes, length, current_length)
        current_length = length
    return (
        rows[: len(hashes)],
        hashes,
        rows[: len(hashes)] == rows[current_length - 1 :],
    )


def _candidate_windows(
    run: pa.RecordBatch, lengths: Sequence[int], sieve: KeyExchange
) -> Entries:
    """Return entries for all windows at the first level, and afterwards for those with both halves in ``keys``."""
    run = run.filter(run["doc_id"].is_valid()) if run["doc_id"].null_count else run
    rows, hashes, is_candidate = _compute_windows(
        Words.of(run["text"], VERBATIM_TABLE), lengths[:-1] or lengths
    )
    if len(lengths) > 1:
        half_length = lengths[-2]
        step = lengths[-1] - lengths[-2]
        is_match = is_candidate & sieve.is_reported(run["keys"], rows, hashes)
        is_candidate = (
            is_match[:-step] & is_match[step:] & (rows[:-step] == rows[step:])
        )
        rows = rows[:-step]
        hashes = window_hashes(hashes, lengths[-1], half_length)
    return run["owner"].to_numpy()[rows[is_candidate]], hashes[is_candidate]


def _remove_chunk_repeats(
    run: pa.RecordBatch, lengths: Sequence[int], decider: KeyExchange
) -> dict:
    words = Words.of(run["text"], VERBATIM_TABLE)
    rows, hashes, in_bounds = _compute_windows(words, lengths)
    duplicate_starts = np.flatnonzero(
        in_bounds & decider.is_reported(run["keys"], rows, hashes)
    )
    coverage_deltas = np.zeros(len(words.starts) + 1, np.int32)
    coverage_deltas[duplicate_starts] += 1
    coverage_deltas[duplicate_starts + lengths[-1]] -= 1
    remove_mask = coverage_deltas.cumsum()[:-1] > 0
    return {
        "text": pc.if_else(
            run["text"].is_valid(), _remove_words(run["text"], words, remove_mask), None
        ),
        "n_words": words.counts,
        "n_removed": np.diff(counts_to_offsets(remove_mask)[words.bounds]),
    }


def _remove_words(texts: pa.Array, words: Words, remove_mask: np.ndarray) -> pa.Array:
    """Remove the masked words and their trailing whitespace, preserving each text's leading whitespace."""
    data, offsets = flatten_bytes(texts)
    part_sizes = np.diff(np.insert(words.starts - words.rows(), words.bounds, offsets))
    keep_mask = np.insert(~remove_mask, words.bounds[:-1], True)
    part_bounds = words.bounds + np.arange(len(offsets))
    return to_binary_column(
        data[np.repeat(keep_mask, part_sizes)],
        counts_to_offsets(part_sizes * keep_mask)[part_bounds],
    )
