"""Cached tokenization that encodes each distinct word of a corpus once instead of at every occurrence.

Token ids are stored as one binary value per text, packed as little-endian unsigned 32-bit integers. This is the
layout that trainers memory-map, and it is far cheaper for Spark to transfer than an array.
"""

from __future__ import annotations

import os
import string
import uuid
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastegrid.llm.texts import to_binary_column, flatten_bytes

Encoder = Callable[[pa.Array], pa.Array]

ID_TYPE = np.dtype("<u4")
IDS_SCHEMA = "doc_id long, ids binary"

CACHE_SCHEMA = pa.schema({"segment": pa.binary(), "ids": pa.binary()})
MAX_CACHE_BYTES = 32 << 20
MAX_CACHED_CHUNKS = 256
MAX_CACHED_ENCODERS = 2

MAX_VOCABULARY_BYTES = 64 << 20

# Bit flags for classifying bytes. In UTF-8, non-ASCII whitespace starts with one of four lead bytes.
BLANK, SOLID, LETTER, STOP = 1, 2, 4, 8
WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
BYTE_FLAGS = bytes(
    BLANK * bytes([byte]).isspace()
    + SOLID * (not bytes([byte]).isspace() and byte not in WHITESPACE_LEAD_BYTES)
    + LETTER * (chr(byte) in string.ascii_letters)
    + STOP * (byte in b".,;:!?")
    for byte in range(256)
)


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """Read a tokenizer file if it is small enough to send to executors. ``folder`` defaults to ``$TOKENIZER_DIR``."""
    path = (
        Path(name)
        if Path(name).is_absolute()
        else Path(folder or os.environ["TOKENIZER_DIR"], name)
    )
    if path.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    return path.read_bytes()


def make_cached_encoder(encode: Encoder) -> Encoder:
    """Return an encoder for batches of texts that calls ``encode`` only on segments not in the worker's cache."""
    encoder_id = uuid.uuid4().hex
    return lambda texts: encode_by_segment(
        texts,
        lambda segments: _encode_with_cache(
            segments, encode, _get_encoder_cache(encoder_id)
        ),
    )


def encode_by_segment(texts: pa.Array, encode: Encoder) -> pa.Array:
    """Split texts where word-splitting tokenizers always do, encode the distinct segments, and reassemble the ids.

    Texts are split before the last whitespace preceding a word, and between a letter and clause-ending punctuation.
    """
    data, offsets = flatten_bytes(texts)
    flags = np.frombuffer(data.tobytes().translate(BYTE_FLAGS), np.uint8)
    boundaries = np.zeros(len(data) + 1, bool)
    boundaries[:-2] = (flags[:-1] & BLANK > 0) & (flags[1:] & SOLID > 0)
    boundaries[offsets - 1] = False
    boundaries[1:-1] |= (flags[:-1] & LETTER > 0) & (flags[1:] & STOP > 0)
    boundaries[offsets] = True
    boundaries = np.flatnonzero(boundaries)
    segments = to_binary_column(data, boundaries).dictionary_encode()
    return concat_binary_ranges(
        encode(segments.dictionary).take(segments.indices),
        np.searchsorted(boundaries, offsets),
    )


def concat_binary_ranges(values: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate the binary values between each pair of consecutive ``bounds``."""
    data, offsets = flatten_bytes(values)
    return to_binary_column(data, offsets[bounds])


def as_strings(values: pa.Array) -> list[str]:
    """Decode values as UTF-8, mapping nulls to empty strings and invalid bytes to replacement characters."""
    return [
        (value or b"").decode(errors="replace")
        for value in values.cast(pa.large_binary()).to_numpy(False)
    ]


@lru_cache(MAX_CACHED_ENCODERS)
def _get_encoder_cache(encoder_id: str) -> list[pa.RecordBatch]:
    """Return this worker's cache for an encoder. It persists across tasks until evicted by more recent encoders."""
    return []


def _encode_with_cache(
    segments: pa.Array, encode: Encoder, cache: list[pa.RecordBatch]
) -> pa.Array:
    """Return ids for distinct ``segments``, encoding and caching misses. A full cache evicts its oldest batches."""
    cached = pa.Table.from_batches(cache, CACHE_SCHEMA)
    segments = segments.cast(pa.binary())
    matches = pc.index_in(cached["segment"], segments)
    hit_indices = matches.drop_null().to_numpy()
    is_miss = np.ones(len(segments), bool)
    is_miss[hit_indices] = False
    misses = segments.filter(is_miss)
    cache.append(
        pa.record_batch([misses, encode(misses).cast(pa.binary())], CACHE_SCHEMA)
    )
    ids = pa.concat_arrays(
        [*cached["ids"].filter(matches.is_valid()).chunks, cache[-1]["ids"]]
    )
    while (
        sum(batch.nbytes for batch in cache) > MAX_CACHE_BYTES
        or len(cache) > MAX_CACHED_CHUNKS
    ):
        del cache[0]
    return ids.take(
        pc.inverse_permutation(np.concatenate([hit_indices, np.flatnonzero(is_miss)]))
    )
