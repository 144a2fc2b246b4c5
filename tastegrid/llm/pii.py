"""PII detection and redaction using bootstrapped context patterns.

Rules detect the seed instances: email addresses, IP addresses, card numbers, phone numbers and secrets. The words
around each identifier in the corpus define a bipartite graph of patterns and instances. A pattern is trusted for a
kind of PII once most of its distinct instances are known to be of that kind. Its remaining instances, such as
numbers without a country code or obfuscated addresses, then get the same label. These provide evidence for more
patterns in the next iteration and are detected wherever they occur, regardless of context.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tastegrid.llm.identifiers import PREFILTER_PATTERN, find_mentions
from tastegrid.llm.segments import as_strings
from tastegrid.llm.texts import (
    select_id_and_text,
    map_chunks,
    restore_rewritten_documents,
    nest_extra_columns,
)
from tastegrid.plans.joins import lookup, broadcast_if_small
from tastegrid.plans.staging import Staged, checkpoint, create_small_table, stage

# Join key. The hash separates rows with the same id but different text, and the id avoids skew from duplicate texts.
ROW_KEY = "concat_ws(':', doc_id, xxhash64(text)) AS row_key"

MENTION_SCHEMA = """row_key string, mentions array<struct<
                    start: long, end: long, kind: string, value: string, patterns: array<string>>>"""

# Standard normal quantile for a 95% confidence interval.
Z_SCORE = 1.96


@dataclass(frozen=True)
class PiiExtraction:
    """The result of PII extraction on a corpus.

    ``patterns`` holds each trusted ``pattern`` and ``instances`` holds each known ``value``, both with a ``kind``
    and ``confidence``. ``found`` holds the detected spans for rows that contain PII.
    """

    docs: DataFrame
    patterns: DataFrame
    instances: DataFrame
    found: Staged

    def spans(self) -> DataFrame:
        """Return ``doc_id`` and the detected ``spans``, sorted by position, for every input row.

        Each span has ``start`` and ``end`` offsets in code points, a ``kind``, a ``by_rule`` flag for rule-based
        matches, and a ``confidence``. Spans of different kinds may overlap.
        """
        joined = lookup(
            select_id_and_text(self.docs).selectExpr("doc_id", ROW_KEY),
            self.found,
            "row_key",
            "left",
        )
        return joined.selectExpr("doc_id", "coalesce(spans, array()) AS spans")

    def redacted(self) -> DataFrame:
        """Return the input rows with each span replaced by its kind, e.g. ``[EMAIL]``. Overlapping spans are merged."""
        joined = lookup(
            nest_extra_columns(self.docs).selectExpr("*", ROW_KEY),
            self.found,
            "row_key",
            "left",
        )
        schema = StructType.fromDDL("text string").add(joined.schema["rest"])
        # Replace nulls with empty arrays, because Spark's Arrow writer takes quadratic time on consecutive null arrays.
        with_spans = joined.selectExpr(
            "text", "rest", "coalesce(spans, array()) AS spans"
        )
        return restore_rewritten_documents(
            self.docs, map_chunks(with_spans, _redact, schema)
        )


def extract_pii(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    max_iterations: int = 3,
    min_confidence: float = 0.5,
) -> PiiExtraction:
    """Detect PII in full document texts. ``seeds`` can supply known ``(value, kind)`` rows, such as employee ids.

    A pattern's confidence is the lower bound of the 95% confidence interval for the fraction of its instances that
    are of one kind. Patterns are trusted at ``min_confidence`` or above. Duplicate texts add no evidence.
    ``max_iterations`` limits semantic drift from the seeds; with 0, only seeds are detected.

    Null and empty texts have no spans, and neither does empty input. Duplicate rows and rows with a null ``doc_id``
    are processed normally. A long text uses a few times its size in memory, plus a kilobyte per identifier.
    """
    texts = select_id_and_text(docs).selectExpr(ROW_KEY, "text")
    mentions = checkpoint(
        map_chunks(texts, _extract_chunk_mentions, MENTION_SCHEMA).selectExpr(
            "row_key", "inline(mentions)"
        )
    )
    seed_instances = mentions.where("kind IS NOT NULL").select("value", "kind")
    if seeds is not None:
        seed_instances = seed_instances.union(seeds.select("value", "kind").dropna())
    known_instances = stage(
        seed_instances.groupBy("value").agg(
            expr("min(kind) AS kind"), expr("1D AS confidence")
        )
    )

    edges = _build_pattern_graph(mentions)
    patterns = create_small_table(
        docs.sparkSession, [], "pattern string, kind string, confidence double"
    )
    for _ in range(max_iterations):
        trusted_patterns = stage(
            _score_patterns(edges, known_instances).where(
                f"confidence >= {min_confidence}"
            )
        )
        patterns = trusted_patterns.df
        previous_count = known_instances.rows
        if trusted_patterns.rows:
            new_instances = _score_instances(edges, trusted_patterns).join(
                broadcast_if_small(known_instances), "value", "left_anti"
            )
            known_instances = stage(known_instances.df.unionByName(new_instances))
        if known_instances.rows == previous_count:
            break

    labeled_mentions = lookup(
        mentions.drop("patterns"),
        known_instances.select("value", "kind AS learned", "confidence"),
        "value",
    )
    spans = labeled_mentions.selectExpr(
        "row_key",
        "struct(start, end, coalesce(kind, learned) AS kind, kind IS NOT NULL AS by_rule, confidence) AS span",
    )
    spans_by_row = stage(
        spans.groupBy("row_key").agg(expr("sort_array(collect_set(span)) AS spans"))
    )
    return PiiExtraction(docs, patterns, known_instances.df, spans_by_row)


def _build_pattern_graph(mentions: DataFrame) -> DataFrame:
    """Return distinct ``(pattern, value)`` edges, with each pattern's instance count as ``reach``.

    Patterns with a single instance are dropped because they cannot label any new instances.
    """
    edges = checkpoint(
        mentions.selectExpr("explode(patterns) AS pattern", "value").distinct()
    )
    return lookup(
        edges,
        stage(
            edges.groupBy("pattern").agg(expr("count(1) AS reach")).where("reach > 1")
        ),
        "pattern",
    )


def _score_patterns(edges: DataFrame, known_instances: Staged) -> DataFrame:
    """Score each pattern and kind by the Wilson lower bound, weighting known instances by their confidence."""
    hit_counts = (
        lookup(edges, known_instances, "value")
        .groupBy("pattern", "kind", "reach")
        .agg(expr("sum(confidence) AS hits"))
    )
    lower_bound = f"(hits + {Z_SCORE**2 / 2}D - {Z_SCORE}D * sqrt(hits * (1 - hits / reach) + {Z_SCORE**2 / 4}D)) / (reach + {Z_SCORE**2}D)"
    return hit_counts.selectExpr("pattern", "kind", f"{lower_bound} AS confidence")


def _score_instances(edges: DataFrame, trusted_patterns: Staged) -> DataFrame:
    """Return each instance's most likely kind, scored by the noisy-OR of its pattern confidences for that kind."""
    support = lookup(edges, trusted_patterns, "pattern").groupBy("value", "kind")
    kind_scores = support.agg(
        expr("round(-expm1(sum(log1p(-confidence))), 9) AS confidence")
    )
    return (
        kind_scores.groupBy("value")
        .agg(expr("max(struct(confidence, kind)) AS best"))
        .select("value", "best.*")
    )


def _extract_chunk_mentions(run: pa.RecordBatch) -> dict:
    run = run.filter(pc.match_substring_regex(run["text"], PREFILTER_PATTERN))
    return {
        "row_key": run["row_key"],
        "mentions": [list(find_mentions(text)) for text in as_strings(run["text"])],
    }


def _redact(run: pa.RecordBatch) -> dict:
    has_spans = pc.greater(run["spans"].value_lengths(), 0)
    pairs = zip(
        as_strings(run["text"].filter(has_spans)),
        run["spans"].filter(has_spans).to_pylist(),
    )
    redacted_texts = pa.array(
        ["".join(_mask_spans(text, spans)) for text, spans in pairs], run["text"].type
    )
    return {"text": pc.replace_with_mask(run["text"], has_spans, redacted_texts)}


def _mask_spans(text: str, spans: list[dict]) -> Iterator[str]:
    cursor = 0
    for span in spans:
        if span["start"] >= cursor:
            yield f"{text[cursor : span['start']]}[{span['kind'].upper()}]"
        cursor = max(cursor, span["end"])
    yield text[cursor:]
