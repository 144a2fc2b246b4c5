"""Utilities for processing texts in size-bounded chunks, with vectorized word splitting and hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastegrid.llm.hashing import LOAD_BYTES, hash_slices

# Chunks are sized so their working arrays stay in cache. The per-row overhead caps the row count for tiny texts.
CHUNK_BYTES = 1 << 20
ROW_OVERHEAD_BYTES = 1 << 10

# Both the JVM and the Python worker keep buffers as large as the largest batch that has passed between them.
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20

SPACE = ord(" ")

# Byte translation tables for the two word-splitting modes. Both map every separator to a space.
VERBATIM_TABLE = bytes(
    SPACE if bytes([byte]).isspace() else byte for byte in range(256)
)
CASE_FOLD_TABLE = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else SPACE for byte in range(256)
).lower()


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, to avoid name collisions with columns that operators add."""
    return docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")


def nest_extra_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, nesting all columns but ``text`` in a ``rest`` struct to avoid collisions."""
    rest = struct(*(_quote_identifier(name) for name in docs.columns if name != "text"))
    return docs.select(
        expr("bigint(doc_id) AS doc_id"),
        expr("string(text) AS text"),
        rest.alias("rest"),
    )


def restore_columns(docs: DataFrame, result: DataFrame) -> DataFrame:
    """Undo :func:`nest_extra_columns`, rebuilding the columns of ``docs`` from the result's ``text`` and ``rest``."""
    return result.select(
        [
            name if name == "text" else col("rest")[name].alias(name)
            for name in docs.columns
        ]
    )


def restore_rewritten_documents(docs: DataFrame, result: DataFrame) -> DataFrame:
    """Apply :func:`restore_columns` and recompute the integer ``n_chars`` column, if any, from the new text."""
    result = restore_columns(docs, result)
    n_chars_type = dict(docs.dtypes).get("n_chars")
    if n_chars_type in ("int", "bigint"):
        return result.withColumn(
            "n_chars", expr(f"coalesce(CAST(length(text) AS {n_chars_type}), n_chars)")
        )
    return result


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of the batches with about ``size`` bytes in ``column``. Rows are never split."""
    for batch in batches:
        row_bytes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
            + ROW_OVERHEAD_BYTES
        )
        starts = np.flatnonzero(
            np.diff((np.cumsum(row_bytes) - row_bytes) // size, prepend=-1)
        )
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` on rows of full texts, setting a small session-wide batch size if none is configured."""
    if df.sparkSession.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))
    return df.mapInArrow(func, schema)


def map_chunks(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Mapping[str, Any]],
    schema: StructType | str,
    column: str = "text",
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to each chunk. It returns columns by name; any it omits are copied from the input chunk."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, column, size):
            result = {**dict(zip(chunk.column_names, chunk.columns)), **kernel(chunk)}
            yield pa.RecordBatch.from_pydict(result, arrow_schema)

    return map_batches(df, apply_kernel, spark_schema)


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and row offsets of a string or binary column. Nulls are treated as empty."""
    values = _as_binary(values)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Invert :func:`flatten_bytes` for elements of any width. ``offsets`` are in elements, not bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as flat arrays.

    ``data`` holds the normalized texts at their ``offsets``, each followed by a space. ``starts`` and ``lengths``
    locate each word in ``data``, and text ``i`` contains the words ``bounds[i]:bounds[i + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, translation: bytes) -> Words:
        raw, offsets = flatten_bytes(texts)
        padded = np.insert(raw, offsets[1:], SPACE).tobytes() + b" " * LOAD_BYTES
        data = np.frombuffer(padded.translate(translation), np.uint8)
        offsets = offsets + np.arange(len(offsets))
        word_boundaries = np.flatnonzero(np.diff(data != SPACE, prepend=False))
        starts = word_boundaries[::2].copy()
        return cls(
            data,
            offsets,
            starts,
            word_boundaries[1::2] - starts,
            np.searchsorted(starts, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """Return the row index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        return hash_slices(self.data, self.starts, self.lengths)


def _as_binary(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    values = values.cast(pa.large_binary()).fill_null(b"")
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
