"""Find hashes shared by multiple documents, at the scale of one hash per word of a corpus.

That is too many hashes to shuffle as rows. Tasks partition their ``(owner, key)`` entries by key range and pack
them into compressed blocks, about five bytes per entry for 32-bit keys. Duplicate keys within a task are resolved
map-side and sent only once, so a passage found in a third of the corpus adds just one entry per block to its range.

The number of ranges grows with the corpus, but each task's fan-out is capped at a few thousand blocks so that they
do not shrink to single entries. Above that cap, entries are shuffled to a span of ranges first and then relayed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tastegrid.llm.hashing import (
    GOLDEN_GAMMA,
    differs_from_previous,
    is_duplicate_sorted,
)
from tastegrid.llm.texts import (
    to_binary_column,
    flatten_bytes,
    map_batches,
    iter_chunks,
)
from tastegrid.plans.limits import get_parallelism, num_chunks, get_rows_per_task
from tastegrid.plans.tiles import map_tiles

Entries = tuple[np.ndarray, np.ndarray]

PACK_SCHEMA = "tile long, settled boolean, n long, payload binary"

# Entries are small enough for a task to process several times its usual row count.
ENTRIES_PER_ROW = 3

FAN_OUT = 4096


@dataclass(frozen=True)
class KeyExchange:
    """A packed shuffle that finds keys with multiple owners and reports them back to those owners.

    Keys are 64-bit hashes, cast to the ``sent`` dtype for matching and to the ``reported`` dtype for reporting.
    Narrow dtypes cause no false negatives but allow false positives: one in three thousand if 32 bits are sent.
    Reported keys only need to be distinguishable within one owner, so they can be narrower still. With
    ``spare_first``, a shared key is not reported to its smallest owner.
    """

    ranges: int
    task_entries: int
    sent: type = np.uint64
    reported: type = np.uint64
    spare_first: bool = False
    fan_out: int = FAN_OUT

    @classmethod
    def covering(cls, spark: SparkSession, num_entries: int) -> KeyExchange:
        """Create an exchange with enough key ranges for about ``num_entries`` entries."""
        task_entries = ENTRIES_PER_ROW * get_rows_per_task(spark)
        return cls(
            max(get_parallelism(spark), num_chunks(num_entries, task_entries)),
            task_entries,
        )

    @property
    def spans(self) -> list[int]:
        """The number of key ranges that a block covers at each shuffle hop."""
        num_hops = max(1, math.ceil(math.log(self.ranges, self.fan_out)))
        return [
            math.ceil(self.ranges ** (1 / num_hops)) ** hop
            for hop in reversed(range(num_hops))
        ]

    def shared(
        self, texts: DataFrame, extract_entries: Callable[[pa.RecordBatch], Entries]
    ) -> DataFrame:
        """Return ``(owner, keys)`` for each owner with shared keys. ``texts`` must have ``owner`` and ``text``."""

        def pack_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for owners, keys in _coalesce_entries(
                map(extract_entries, iter_chunks(batches)), self.task_entries
            ):
                shared_indices, keep_mask = self._settle(owners, keys)
                for blocks in (
                    self._to_owners(owners, keys, shared_indices),
                    self._to_keys(owners, keys, keep_mask),
                ):
                    yield from map(pa.RecordBatch.from_pydict, blocks)

        def match_keys(blocks: pa.Table) -> Iterator[dict]:
            is_resolved = blocks["settled"].to_numpy()
            if len(self.spans) == 1:
                yield blocks.filter(is_resolved).to_pydict()
            else:
                owners, keys, _ = _unpack(blocks.filter(is_resolved), self.reported)
                yield from self._to_owners(owners, keys, np.arange(len(keys)))
            owners, keys, _ = _unpack(blocks.filter(~is_resolved), self.sent)
            yield from self._to_owners(owners, keys, self._settle(owners, keys)[0])

        def group_by_owner(blocks: pa.Table) -> Iterator[dict]:
            owners, keys, _ = _unpack(blocks, self.reported)
            order = np.lexsort((keys, owners))
            order = order[
                differs_from_previous(owners[order])
                | differs_from_previous(keys[order])
            ]
            starts = np.flatnonzero(differs_from_previous(owners[order]))
            yield {
                "owner": owners[order[starts]],
                "keys": to_binary_column(keys[order], np.append(starts, len(order))),
            }

        # Map-side deduplication depends on row order, so sort to make task retries deterministic.
        packed = map_batches(
            texts.sortWithinPartitions("owner", "text"), pack_entries, PACK_SCHEMA
        )
        matched = map_tiles(
            [self._relayed(packed)], self.ranges, match_keys, PACK_SCHEMA
        )
        return map_tiles(
            [self._relayed(matched)],
            self.ranges,
            group_by_owner,
            "owner long, keys binary",
        )

    def is_reported(
        self, reported: pa.Array, row_indices: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the keys that appear in their own row of ``reported``, a ``keys`` column."""
        data, offsets = flatten_bytes(reported)
        reported_keys = data.view(self.reported)
        salts = np.arange(len(reported), dtype=np.uint64) * GOLDEN_GAMMA
        salted_keys = reported_keys + np.repeat(
            salts, np.diff(offsets) // reported_keys.itemsize
        )
        return np.asarray(
            pc.is_in(
                pa.array(keys.astype(self.reported) + salts[row_indices]),
                pa.array(salted_keys),
            )
        )

    def _relayed(self, blocks: DataFrame) -> DataFrame:
        """Reshuffle blocks until each covers one range. A span is spread over as many tasks as it has ranges."""
        for span, next_span in pairwise(self.spans):
            salted = blocks.selectExpr(
                "* EXCEPT (tile)",
                f"tile * {span} + pmod(xxhash64(payload), {span}) AS tile",
            )
            blocks = map_tiles(
                [salted],
                self.ranges,
                partial(self._relay, span=span, next_span=next_span),
                PACK_SCHEMA,
            )
        return blocks

    def _relay(self, blocks: pa.Table, span: int, next_span: int) -> Iterator[dict]:
        # Retries must produce identical blocks, since the payload determines the next partition.
        blocks, first_range = (
            blocks.sort_by("payload"),
            blocks["tile"][0].as_py() // span * span,
        )
        for is_resolved, key_type in ((False, self.sent), (True, self.reported)):
            owners, keys, offsets = _unpack(
                blocks.filter(pc.equal(blocks["settled"], is_resolved)), key_type, span
            )
            order = np.argsort(owners, kind="stable")
            yield from self._pack(
                owners[order],
                keys[order],
                first_range + offsets[order],
                is_resolved,
                next_span,
            )

    def _settle(
        self, owners: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of entries to report and a mask that deduplicates by key, keeping the smallest owner."""
        # Most keys are unique. Sorting their hash prefixes packed with their indices rules those out cheaply.
        index_bits = len(keys).bit_length()
        packed = np.sort(
            keys * GOLDEN_GAMMA >> index_bits << index_bits
            | np.arange(len(keys), dtype=np.uint64)
        )
        candidates = (
            packed[is_duplicate_sorted(packed >> index_bits)] & (1 << index_bits) - 1
        ).astype(np.int64)
        candidates = candidates[np.lexsort((owners[candidates], keys[candidates]))]

        is_new_key = differs_from_previous(keys[candidates])
        keep_mask = np.ones(len(keys), bool)
        keep_mask[candidates[~is_new_key]] = False
        distinct = candidates[is_new_key | differs_from_previous(owners[candidates])]
        return (
            distinct[
                (
                    ~differs_from_previous(keys[distinct])
                    if self.spare_first
                    else is_duplicate_sorted(keys[distinct])
                )
            ],
            keep_mask,
        )

    def _to_keys(
        self, owners: np.ndarray, keys: np.ndarray, keep_mask: np.ndarray
    ) -> Iterator[dict]:
        keys = keys[keep_mask]
        return self._pack(
            owners[keep_mask],
            keys.astype(self.sent),
            self._range_of(keys),
            False,
            self.spans[0],
        )

    def _to_owners(
        self, owners: np.ndarray, keys: np.ndarray, indices: np.ndarray
    ) -> Iterator[dict]:
        indices = indices[np.argsort(owners[indices])]
        range_ids = self._range_of(owners[indices].view(np.uint64) * GOLDEN_GAMMA)
        return self._pack(
            owners[indices],
            keys[indices].astype(self.reported),
            range_ids,
            True,
            self.spans[0],
        )

    def _range_of(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * self.ranges >> 32).view(np.int64)

    def _pack(
        self,
        owners: np.ndarray,
        keys: np.ndarray,
        range_ids: np.ndarray,
        is_resolved: bool,
        span: int,
    ) -> Iterator[dict]:
        """Serialize one block per span. Owner deltas and range offsets are split into byte planes and compressed."""
        if not len(keys):
            return
        tiles = (range_ids // span).astype(np.min_scalar_type(self.ranges // span))
        order = np.argsort(tiles, kind="stable")
        tiles = tiles[order]
        owners = owners[order]
        keys = keys[order]
        bounds = np.append(np.flatnonzero(differs_from_previous(tiles)), len(tiles))
        codec, payloads = pa.Codec("zstd", 1), []
        for start, end in pairwise(bounds):
            values = np.diff(owners[start:end], prepend=0)
            if span > 1:
                values = np.column_stack([values, range_ids[order[start:end]] % span])
            planes = values.view(np.uint8).reshape(end - start, -1).T
            payloads.append(
                keys[start:end].tobytes()
                + codec.compress(planes.tobytes(), asbytes=True)
            )
        tiles = tiles[bounds[:-1]].astype(np.int64)
        yield {
            "tile": tiles,
            "settled": np.full(len(tiles), is_resolved),
            "n": np.diff(bounds),
            "payload": payloads,
        }


def _unpack(
    blocks: pa.Table, key_type: type, span: int = 1
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deserialize blocks into owners, keys and range offsets within the span (empty if ``span`` is 1)."""
    codec = pa.Codec("zstd")
    width = 8 if span == 1 else 16
    owners, keys, range_offsets = (
        [np.empty(0, dtype)] for dtype in (np.int64, key_type, np.int64)
    )
    for n, payload in zip(blocks["n"].to_pylist(), blocks["payload"].to_pylist()):
        keys.append(np.frombuffer(payload, key_type, n))
        planes = np.frombuffer(
            codec.decompress(payload[keys[-1].nbytes :], width * n), np.uint8
        ).reshape(width, n)
        values = np.ascontiguousarray(planes.T).view(np.int64)
        owners.append(values[:, 0].cumsum())
        range_offsets.append(values[:, 1:].flatten())
    return np.concatenate(owners), np.concatenate(keys), np.concatenate(range_offsets)


def _coalesce_entries(chunks: Iterator[Entries], size: int) -> Iterator[Entries]:
    """Concatenate consecutive chunks into batches of at least ``size`` entries. The last may be smaller."""
    buffer: list[Entries] = []
    for chunk in chunks:
        buffer.append(chunk)
        if sum(len(keys) for _, keys in buffer) >= size:
            merged, buffer = tuple(map(np.concatenate, zip(*buffer))), []
            yield merged
    if buffer:
        yield tuple(map(np.concatenate, zip(*buffer)))
