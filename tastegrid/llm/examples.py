"""Shared classifier utilities: collect a bounded training sample of labelled documents and score a corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tastegrid.functions.arrays import columns
from tastegrid.llm.texts import (
    select_id_and_text,
    map_batches,
    map_chunks,
    restore_columns,
    iter_chunks,
    nest_extra_columns,
)
from tastegrid.plans.staging import checkpoint

# 32 MB of four-byte features.
MAX_SAMPLE_VALUES = 8_000_000


class Classifier(Protocol):
    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text in a chunk."""


def collect_examples(
    docs: DataFrame,
    labels: DataFrame,
    featurize: Callable[[pa.Array], pa.Array],
    element_type: str,
    max_rows: int,
    max_values: int = MAX_SAMPLE_VALUES,
) -> tuple[pa.ListArray, np.ndarray]:
    """Collect features and labels for a deterministic uniform sample of documents in ``labels (doc_id, label)``.

    The sample is capped at ``max_rows`` documents or ``max_values`` features, whichever comes first. Labels other
    than 0 and 1 are ignored, and 1 takes precedence if a document has both. A duplicate ``doc_id`` counts once.
    """
    texts = select_id_and_text(docs)
    targets = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "double(label) AS label"
    ).where("label IN (0, 1)")
    labelled = (
        targets.groupBy("doc_id")
        .agg(expr("max(label) AS label"))
        .join(texts.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels = (
        labelled.selectExpr("*", "xxhash64('example', doc_id) AS draw")
        .orderBy("draw")
        .limit(max_rows)
    )
    featurized = map_chunks(
        texts.join(broadcast(sampled_labels), "doc_id"),
        lambda chunk: {"features": featurize(chunk["text"])},
        f"draw long, label double, features array<{element_type}>",
    )
    examples = checkpoint(
        featurized.groupBy("draw", "label").agg(expr("min(features) AS features"))
    )

    draws, sizes = columns(
        examples.selectExpr("draw", "size(features) AS n").toArrow().sort_by("draw"),
        "draw",
        "n",
    )
    over_limit = draws[np.cumsum(sizes) > max_values]
    sample = (
        (examples.where(f"draw < {over_limit[0]}L") if len(over_limit) else examples)
        .toArrow()
        .sort_by("draw")
    )
    features = sample["features"].combine_chunks()
    targets = sample["label"].to_numpy()
    del sample
    pa.default_memory_pool().release_unused()
    return features, targets


def score_documents(docs: DataFrame, model: Classifier) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each row, based only on its full text. Null text is treated as empty."""
    return map_chunks(
        select_id_and_text(docs),
        lambda chunk: {"score": model.scores(chunk["text"])},
        "doc_id long, score double",
    )


def filter_below_threshold(
    docs: DataFrame, model: Classifier, threshold: float
) -> DataFrame:
    """Keep rows whose text scores below ``threshold``, preserving all columns."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            chunk.filter(model.scores(chunk["text"]) < threshold)
            for chunk in iter_chunks(batches)
        )

    nested_docs = nest_extra_columns(docs)
    return restore_columns(
        docs, map_batches(nested_docs, filter_batches, nested_docs.schema)
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def prior_logit(labels: np.ndarray, prior_rate: float) -> float:
    """Return the log odds of label 1, smoothed with one pseudo-example at ``prior_rate`` to keep them finite."""
    return float(
        np.log(
            (labels.sum() + prior_rate) / (len(labels) - labels.sum() + 1 - prior_rate)
        )
    )
