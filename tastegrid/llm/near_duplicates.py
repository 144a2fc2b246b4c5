"""Near-duplicate detection using DartMinHash LSH candidates, verified by exact weighted Jaccard similarity.

Exact duplicates are collapsed first. Each candidate group is then compared block by block against its pivot, which
resolves small groups and links large sets of near duplicates in linear time. The remaining large groups are
compared across classes, after pruning texts with too many unique shingles to match any other. This avoids an
all-pairs comparison when boilerplate fills a bucket with dissimilar texts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tastegrid.functions.arrays import from_matrix
from tastegrid.llm.buckets import (
    assign_cross_family_blocks,
    assign_pivot_blocks,
    build_candidate_groups,
    compare_blocks,
)
from tastegrid.llm.components import connected_components, find_component_roots
from tastegrid.llm.darts import compute_signatures, hash_weighted_shingles
from tastegrid.llm.hashing import differs_from_previous, is_duplicate_sorted, mix64
from tastegrid.llm.shared_keys import Entries, KeyExchange
from tastegrid.llm.texts import select_id_and_text, map_chunks
from tastegrid.plans.joins import lookup, broadcast_if_small
from tastegrid.plans.limits import get_rows_per_task
from tastegrid.plans.ranking import top_n
from tastegrid.plans.staging import Staged, checkpoint, stage

SIGNATURE_SCHEMA = "id long, digest binary, shingles long, buckets array<long>"
LINK_SCHEMA = "id long, root long"

# A text's weight is its shingle count. This minimum bounds the number of texts per block.
MIN_WEIGHT = 512
FIRST_PASS_BLOCKS_PER_TASK = 8
SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class SimilaritySettings:
    """Shingling and LSH parameters for near-duplicate detection.

    Two texts are near duplicates if their ``width``-word shingles have a weighted Jaccard similarity of at least
    ``threshold``. Words are runs of letters and digits, with A-Z case-folded. Each band has ``band_size`` hashes,
    and the number of bands is chosen so that a pair exactly at the threshold shares no band with probability at
    most ``miss``. The false negative rate is much lower for more similar pairs.
    """

    threshold: float = 0.8
    width: int = 5
    band_size: int = 5
    miss: float = 1e-5

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss < 1
            and self.width > 0
            and self.band_size > 0
        ):
            raise ValueError(f"{self} is out of range")

    @property
    def bands(self) -> int:
        collision_prob = self.threshold**self.band_size
        return (
            1
            if collision_prob == 1
            else math.ceil(math.log(self.miss) / math.log1p(-collision_prob))
        )

    def sign(self, batch: pa.RecordBatch) -> dict:
        row_indices, shingle_hashes = hash_weighted_shingles(batch["text"], self.width)
        signatures = compute_signatures(
            row_indices, shingle_hashes, self.bands * self.band_size
        )
        buckets = mix64(signatures).reshape(-1, self.bands, self.band_size).sum(axis=2)
        return {
            "shingles": np.bincount(row_indices),
            "buckets": from_matrix(buckets.view(np.int64)),
        }

    def link(self, texts: pa.Table, left: np.ndarray, right: np.ndarray) -> dict:
        """Compute exact similarities between two blocks and return a minimal edge set connecting similar texts."""
        row_indices, shingle_hashes = hash_weighted_shingles(texts["text"], self.width)
        sizes = np.bincount(row_indices)
        overlap = _count_shared_shingles(row_indices, shingle_hashes, left, right)
        left_idx, right_idx = np.nonzero(
            overlap / (sizes[left, None] + sizes[right] - overlap) >= self.threshold
        )
        ids = texts["id"].to_numpy()
        roots = find_component_roots(ids, left[left_idx], right[right_idx])
        return {"id": ids[roots < ids], "root": roots[roots < ids]}


def find_duplicate_classes(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``kept`` for every input row.

    ``class_id`` is the smallest id in the document's connected component of near duplicates. A text shorter than
    one shingle only matches texts with the same words. Null, empty and wordless texts form a single class. Rows
    with the same ``doc_id`` are treated as one document, which can match through any of its texts. Rows with a
    null ``doc_id`` are excluded from matching and kept with a null class.

    Other columns are not read, and empty input returns no rows. A long text uses tens of times its size in memory.
    """
    classes = lookup(
        select_id_and_text(docs).selectExpr("doc_id AS id"),
        _find_class_roots(docs, similarity),
        "id",
        "left",
    )
    return classes.selectExpr(
        "id AS doc_id", "coalesce(root, id) AS class_id", "root IS NULL AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the rows that :func:`find_duplicate_classes` marks as kept, with all their columns.

    Rows with the same non-null ``doc_id`` are deduplicated, keeping the first when sorted by text.
    """
    keyed_docs = docs.selectExpr("bigint(doc_id) AS id", "struct(*) AS doc")
    deduplicated = lookup(
        keyed_docs, _find_class_roots(docs, similarity), "id", "left_anti"
    )
    duplicate_ids = stage(
        keyed_docs.where("id IS NOT NULL")
        .groupBy("id")
        .count()
        .where("count > 1")
        .select("id")
    )
    if duplicate_ids.rows:
        first_per_id = top_n(
            lookup(deduplicated, duplicate_ids, "id", "left_semi"),
            ["id"],
            ["doc.text"],
            1,
        ).drop("rank")
        deduplicated = lookup(
            deduplicated, duplicate_ids, "id", "left_anti"
        ).unionByName(first_per_id)
    return deduplicated.select("doc.*")


def _find_class_roots(docs: DataFrame, similarity: SimilaritySettings) -> Staged:
    """Return ``(id, root)`` for each document that is not the root (smallest id) of its class."""
    block_weight = max(
        get_rows_per_task(docs.sparkSession), FIRST_PASS_BLOCKS_PER_TASK * MIN_WEIGHT
    )
    texts = (
        select_id_and_text(docs)
        .where("doc_id IS NOT NULL")
        .selectExpr("doc_id AS id", "coalesce(text, '') AS text")
    )
    hashed_texts = texts.selectExpr("*", "unhex(md5(text)) AS digest")
    signatures = checkpoint(map_chunks(hashed_texts, similarity.sign, SIGNATURE_SCHEMA))

    id_ranges = signatures.groupBy("digest").agg(
        expr("min(id) AS root"), expr("max(id) AS highest")
    )
    with_roots = lookup(
        signatures,
        stage(id_ranges.where("root < highest").drop("highest")),
        "digest",
        "left",
    )
    bucket_entries = with_roots.where("root IS NULL OR root = id").selectExpr(
        "id",
        "shingles",
        f"greatest(shingles, {MIN_WEIGHT}) AS weight",
        "explode(buckets) AS bucket",
    )
    members = stage(build_candidate_groups(bucket_entries))
    exact_duplicate_edges = with_roots.where("root < id").select("id", "root")
    if not members.rows:
        return connected_components(exact_duplicate_edges)

    candidates = checkpoint(
        lookup(
            texts, stage(members.df.select("id").distinct()), "id", "left_semi"
        ).distinct()
    )
    block_assignments = assign_pivot_blocks(
        members.df, block_weight // FIRST_PASS_BLOCKS_PER_TASK
    )
    pivot_edges = compare_blocks(
        block_assignments.join(candidates, "id"), similarity.link, LINK_SCHEMA
    )
    roots = connected_components(exact_duplicate_edges.union(pivot_edges))

    unresolved = _filter_unresolved_groups(
        block_assignments.where("blocks > 1 AND (id != pivot OR block = 0)"), roots
    )
    if not unresolved.rows:
        return roots
    block_assignments = assign_cross_family_blocks(
        _prune_candidates(unresolved, candidates, similarity), block_weight
    )
    cross_class_edges = stage(
        compare_blocks(
            block_assignments.join(candidates, "id"), similarity.link, LINK_SCHEMA
        )
    )
    return (
        connected_components(roots.df.union(cross_class_edges.df))
        if cross_class_edges.rows
        else roots
    )


def _filter_unresolved_groups(members: DataFrame, roots: Staged) -> Staged:
    """Return the members of groups that still span multiple classes, with their current class as ``family``."""
    labeled = members.join(broadcast_if_small(roots), "id", "left").selectExpr(
        "id", "pivot", "shingles", "weight", "coalesce(root, id) AS family"
    )
    unresolved_groups = (
        labeled.groupBy("pivot")
        .agg(expr("min(family) < max(family) AS mixed"))
        .where("mixed")
    )
    return stage(
        lookup(labeled, stage(unresolved_groups), "pivot", "left_semi"),
        shingles="sum(shingles)",
    )


def _prune_candidates(
    members: Staged, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Drop members that share too few shingles with all other members combined to reach the similarity threshold."""

    def extract_shingle_hashes(batch: pa.RecordBatch) -> Entries:
        row_indices, shingle_hashes = hash_weighted_shingles(
            batch["text"], similarity.width
        )
        return batch["owner"].to_numpy()[row_indices], shingle_hashes

    member_texts = texts.join(
        broadcast_if_small(members), "id", "left_semi"
    ).selectExpr("id AS owner", "text")
    shared_keys = KeyExchange.covering(
        texts.sparkSession, members.metrics["shingles"]
    ).shared(member_texts, extract_shingle_hashes)
    shared_counts = members.df.join(
        shared_keys.selectExpr("owner AS id", "length(keys) DIV 8 AS shared"), "id"
    )
    return checkpoint(
        shared_counts.where(f"shared / shingles >= {similarity.threshold}D").drop(
            "shared"
        )
    )


def _count_shared_shingles(
    row_indices: np.ndarray, hashes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the shingle hashes shared by each left/right pair of texts by multiplying incidence matrices.

    Hashes that occur in only one text are skipped, so a text's overlap with itself is undercounted.
    """
    n_texts = row_indices[-1] + 1
    order = np.argsort(hashes)
    order = order[is_duplicate_sorted(hashes[order])]
    row_indices = row_indices[order]
    col_indices = np.cumsum(differs_from_previous(hashes[order])) - 1
    overlap = np.zeros((len(left), len(right)))
    for batch in np.split(
        np.arange(len(row_indices)),
        np.flatnonzero(differs_from_previous(col_indices // SHINGLE_BATCH_SIZE)),
    )[1:]:
        batch_cols = col_indices[batch] % SHINGLE_BATCH_SIZE
        incidence = np.zeros((n_texts, batch_cols[-1] + 1), np.float32)
        incidence[row_indices[batch], batch_cols] = 1
        overlap += incidence[left] @ incidence[right].T
    return overlap
