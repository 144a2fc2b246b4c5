"""Byte-level BPE tokenization, vectorized over the distinct words of a batch of documents.

Each task stores the distinct words in its part of the corpus as linked lists of tokens, with an inverted index from
each mergeable pair to its positions. It then applies the merges in rank order, each to all its positions in one
step, and reindexes only the affected neighbours. No shuffle is required.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator, Mapping
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from tastegrid.functions.arrays import run_positions
from tastegrid.llm.hashing import differs_from_previous
from tastegrid.llm.segments import (
    ID_TYPE,
    IDS_SCHEMA,
    as_strings,
    make_cached_encoder,
    concat_binary_ranges,
    read_vocabulary,
)
from tastegrid.llm.texts import (
    to_binary_column,
    flatten_bytes,
    select_id_and_text,
    map_chunks,
    counts_to_offsets,
)

# Pre-tokenization pattern. Merges apply only within contractions, letters, numbers, other symbols, or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Character classes are pinned to Unicode 16 to match tiktoken. These code points became letters or numbers later.
NEWER_UNICODE_ALPHANUMERICS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
NEWER_UNICODE_CLASS = (
    "["
    + regex.sub(
        r"(\w+)\s*",
        lambda match: chr(int(match[1], 16)),
        NEWER_UNICODE_ALPHANUMERICS.strip(),
    )
    + "]"
)
PINNED_PATTERN = "(?V1)" + regex.sub(
    r"\\p\{.\}", lambda match: f"[{match[0]}--{NEWER_UNICODE_CLASS}]", SPLIT_PATTERN
)

# Each merge has a fixed cost per chunk, so use large chunks to amortize it.
CHUNK_BYTES = 12 << 20

DECODED_SCHEMA = f"{IDS_SCHEMA}, decoded binary"
NONE = -1


class ByteBpe:
    """A tokenizer for a trained BPE vocabulary: every byte is a token, and a merge's rank is its output token id."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if sorted(ranks.values()) != list(range(len(ranks))) or any(
            bytes([byte]) not in ranks for byte in range(256)
        ):
            raise ValueError(
                "ranks must run from 0 without gaps and cover all 256 bytes"
            )
        self.tokens = pa.array(sorted(ranks, key=ranks.get), pa.large_binary())
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split_idx]] << 32 | ranks[token[split_idx:]], rank)
            for token, rank in ranks.items()
            for split_idx in range(1, len(token))
            if token[:split_idx] in ranks and token[split_idx:] in ranks
        )
        self._pairs, self._ranks = np.array(
            [*merges, (np.iinfo(np.int64).max, NONE)]
        ).T.copy()

    @classmethod
    def from_file(cls, name: str, folder: str | None = None) -> ByteBpe:
        """Load a rank file with one Base64-encoded token and its rank per line."""
        lines = filter(
            None, map(bytes.split, read_vocabulary(name, folder).splitlines())
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the full text's token ``ids``, as little-endian 32-bit integers, for each input row.

        Null and empty texts produce no ids. Special tokens are encoded as ordinary text. A long text needs tens of
        times its size in memory. Other columns are not read, and empty input returns no rows.
        """
        encode = make_cached_encoder(self.encode_texts)
        return map_chunks(
            select_id_and_text(docs),
            lambda chunk: {"ids": encode(chunk["text"])},
            IDS_SCHEMA,
            size=CHUNK_BYTES,
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``ids`` and the ``decoded`` bytes. Null ids are treated as empty; unknown ids raise."""
        df = encoded.selectExpr("bigint(doc_id) AS doc_id", "ids")
        return map_chunks(
            df,
            lambda chunk: {"decoded": self.decode_ids(chunk["ids"])},
            DECODED_SCHEMA,
            column="ids",
        )

    def encode_and_decode(self, docs: DataFrame) -> DataFrame:
        """Compute ``decode(encode(docs))`` with one Python worker per task instead of two."""
        encode = make_cached_encoder(self.encode_texts)

        def round_trip(chunk: pa.RecordBatch) -> dict:
            ids = encode(chunk["text"])
            return {"ids": ids, "decoded": self.decode_ids(ids)}

        return map_chunks(
            select_id_and_text(docs), round_trip, DECODED_SCHEMA, size=CHUNK_BYTES
        )

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        words_per_text = _pretokenize(as_strings(texts))
        words = pa.array(chain.from_iterable(words_per_text), pa.large_string()).cast(
            pa.large_binary()
        )
        text_offsets = counts_to_offsets(
            np.fromiter(map(len, words_per_text), np.int64, len(words_per_text))
        )
        del words_per_text
        dict_encoded = pc.dictionary_encode(words)
        return concat_binary_ranges(
            self._replay(dict_encoded.dictionary).take(dict_encoded.indices),
            text_offsets,
        )

    def decode_ids(self, ids: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(ids)
        if (offsets % ID_TYPE.itemsize).any():
            raise ValueError("ids must be whole 32-bit integers")
        return concat_binary_ranges(
            self.tokens.take(data.view(ID_TYPE)), offsets // ID_TYPE.itemsize
        )

    def _replay(self, words: pa.Array) -> pa.Array:
        """Encode non-empty words as token ids. Links at word boundaries point to a trailing sentinel with no token."""
        data, offsets = flatten_bytes(words)
        sentinel = len(data)
        token_ids = np.append(self._byte_ids[data], np.int32(NONE))
        prev_pos, next_pos = (
            np.arange(sentinel + 1, dtype=np.int32) + step for step in (-1, 1)
        )
        prev_pos[offsets], next_pos[offsets - 1] = sentinel, sentinel

        index = _PairIndex(sentinel + 1)
        index.file(
            np.arange(sentinel, dtype=np.int32),
            self._merge_ranks(token_ids[:-1], token_ids[next_pos[:-1]]),
        )
        for rank, positions in index:
            # Pairs overlap in a run such as "aaaaa", so merge every other pair, starting from the left.
            overlaps = next_pos[positions[:-1]] == positions[1:]
            if overlaps.any():
                run_lengths = np.diff(
                    np.flatnonzero(np.concatenate([[True], ~overlaps, [True]]))
                )
                positions = positions[run_positions(run_lengths) % 2 == 0]
            removed = next_pos[positions]
            token_ids[positions], token_ids[removed], index.ranks[removed] = (
                rank,
                NONE,
                NONE,
            )
            next_pos[positions] = next_pos[removed]
            prev_pos[next_pos[positions]] = positions
            affected = np.concatenate([prev_pos[positions], positions])
            index.file(
                affected,
                self._merge_ranks(token_ids[affected], token_ids[next_pos[affected]]),
            )
        return to_binary_column(
            token_ids[token_ids != NONE].astype(ID_TYPE),
            counts_to_offsets(token_ids != NONE)[offsets],
        )

    def _merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], NONE)


def _pretokenize(texts: list[str]) -> list[list[str]]:
    """Split each text into words. The slower, pinned pattern is used only for texts with newer Unicode characters."""
    splitters = (
        regex.compile(SPLIT_PATTERN).findall,
        regex.compile(PINNED_PATTERN).findall,
    )
    has_newer_unicode = (
        pc.match_substring_regex(
            pa.array(texts, pa.large_string()), NEWER_UNICODE_CLASS
        )
        .to_numpy(False)
        .tolist()
    )
    return [
        splitters[use_pinned](text)
        for text, use_pinned in zip(texts, has_newer_unicode)
    ]


class _PairIndex:
    """An inverted index from merge rank to pair start positions. Stale entries are dropped lazily, when popped."""

    def __init__(self, size: int) -> None:
        self.ranks = np.full(size, NONE, np.int32)
        self._positions: dict[int, list[np.ndarray]] = {}
        self._waiting: list[int] = []

    def file(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        self.ranks[positions] = ranks
        entries = np.sort((ranks << 32 | positions)[ranks != NONE])
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        starts = np.flatnonzero(differs_from_previous(ranks))
        for rank, (start, end) in zip(
            ranks[starts].tolist(), pairwise([*starts.tolist(), len(entries)])
        ):
            if rank not in self._positions:
                heapq.heappush(self._waiting, rank)
            self._positions.setdefault(rank, []).append(positions[start:end])

    def __iter__(self) -> Iterator[tuple[int, np.ndarray]]:
        """Pop and yield the lowest rank with its sorted, distinct positions until the heap is empty."""
        while self._waiting:
            rank = heapq.heappop(self._waiting)
            positions = np.concatenate(self._positions.pop(rank))
            positions = np.sort(positions[self.ranks[positions] == rank])
            if len(positions):
                yield rank, positions[differs_from_previous(positions)]
