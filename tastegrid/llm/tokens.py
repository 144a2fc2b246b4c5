"""Turning documents into pieces of token ids that fit a training sequence, with the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from array import array
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tastegrid.llm.segments import (
    ID_TYPE,
    IDS_SCHEMA,
    as_strings,
    make_cached_encoder,
    encode_by_segment,
    read_vocabulary,
)
from tastegrid.llm.texts import (
    to_binary_column,
    select_id_and_text,
    map_chunks,
    counts_to_offsets,
)

CHUNK_BYTES = 3 << 20
ENCODE_BATCH_SIZE = 256

# Has every kind of cut between segments, to show whether a tokenizer treats them independently.
PROBE_TEXT = (
    "It's one, two;  three: and\n\nfour!\tFive?  Déjà vu... of the 1,024 U.S. items. \n"
)

# Normalizers that never look across such a cut.
LOCAL_NORMALIZERS = [
    *({"type": name} for name in ("NFC", "NFD", "Lowercase")),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]


def load_tokenizer(name: str, folder: str | None = None) -> Tokenizer:
    """A tokenizer from its JSON file, set to neither cut nor pad."""
    tokenizer = Tokenizer.from_buffer(read_vocabulary(name, folder))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def tokenize(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """``doc_id`` and the ``ids`` of the whole text, as little-endian 32-bit integers, for every input row.

    No special tokens are added, and a null text is empty. A tokenizer that works word by word is given only the
    distinct words; any other is given the texts. A long text takes tens of times its size in memory. Other columns
    are not read, and an empty table gives no rows.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(texts: pa.Array) -> pa.Array:
        return _encode(shipped.value, texts)

    chosen = (
        make_cached_encoder(encode) if _supports_segment_encoding(tokenizer) else encode
    )
    return map_chunks(
        select_id_and_text(docs),
        lambda run: {"ids": chosen(run["text"])},
        IDS_SCHEMA,
        size=CHUNK_BYTES,
    )


def split_into_pieces(encoded: DataFrame, capacity: int, end_id: int) -> DataFrame:
    """End each row's ``ids`` with ``end_id`` and cut them into pieces of ``capacity``, the last maybe shorter.

    Returns ``doc_id``, ``piece`` from 0, ``start`` (the document's ids before it), ``length`` and ``ids``. Null
    ids are none.
    """
    width = ID_TYPE.itemsize
    end = np.array(end_id, ID_TYPE).tobytes().hex()
    pieces = f"""transform(sequence(0, (length(ids) - 1) DIV {width * capacity}),
                           n -> substring(ids, int(n * {width * capacity} + 1), {width * capacity}))"""
    return (
        encoded.selectExpr("doc_id", f"concat(nvl(ids, X''), X'{end}') AS ids")
        .selectExpr("doc_id", f"posexplode({pieces}) AS (piece, ids)")
        .selectExpr(
            "doc_id",
            "piece",
            f"piece * {capacity}L AS start",
            f"length(ids) DIV {width} AS length",
            "ids",
        )
    )


def _supports_segment_encoding(tokenizer: Tokenizer) -> bool:
    """Whether nothing in its configuration can reach across a cut between segments, and a probe agrees."""
    settings = json.loads(tokenizer.to_str())
    normalizer = settings["normalizer"] or {"normalizers": []}
    is_local = all(
        step in LOCAL_NORMALIZERS
        for step in normalizer.get("normalizers", [normalizer])
    )
    spans_cut = any(
        added["lstrip"]
        or added["rstrip"]
        or added["single_word"]
        or regex.search(r"[\s.,;:!?]", added["content"])
        for added in settings["added_tokens"]
    )
    if spans_cut or not is_local or not settings["pre_tokenizer"]:
        return False
    probe = pa.array([PROBE_TEXT])
    encode = partial(_encode, tokenizer)
    return encode_by_segment(probe, encode) == encode(probe)


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    # A task has one core. The library would start a thread, with a heap of its own, for each core of the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    ids, counts = array("I"), array("q")
    for start in range(0, len(texts), ENCODE_BATCH_SIZE):
        batch = as_strings(texts[start : start + ENCODE_BATCH_SIZE])
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False):
            ids.extend(encoding.ids)
            counts.append(len(encoding))
    return to_binary_column(np.array(ids, ID_TYPE), counts_to_offsets(np.array(counts)))
