"""Approximate nearest neighbor search using multi-index hashing.

Each vector is quantized to a learned 64-bit code. A search retrieves all codes within a Hamming radius of the query
code and reranks them by exact cosine similarity. The radius is the smallest that reaches the target recall on a
sample of queries, using brute-force search as the ground truth.

The hash tables are partitioned by substring value, and each query is joined only to the cells it probes (see
``probe_cells``). If the radius is so large that those cells would cover most of the index, as with uniformly
distributed vectors, it is cheaper to shard the vectors by id hash and probe every shard's tables with each block of
queries. Both strategies return the same results.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, desc, expr

from tastegrid.functions.arrays import (
    columns,
    pop_top_n_indices,
    row_slices,
    run_positions,
)
from tastegrid.llm.embeddings import to_unit_matrix, select_valid_vectors
from tastegrid.llm.hamming import BITS, Quantizer, SubstringTables, hamming_distance
from tastegrid.llm.probe_cells import ProbeCells
from tastegrid.plans.audit import audit_sample
from tastegrid.plans.limits import get_vectors_per_block
from tastegrid.plans.ranking import top_n
from tastegrid.plans.staging import Staged, checkpoint, stage
from tastegrid.plans.tiles import TileGrid, Kernel, map_tiles

log = logging.getLogger(__name__)

NEIGHBOR_SCHEMA = "query_id long, vec_id long, score double, hamming int"
EXPANSION_FACTOR = 8

# Cell probing shuffles each vector once per table, which pays off if a query scans at most this fraction of the index.
MAX_COVERAGE = 0.5


@dataclass(frozen=True)
class Search:
    """Search result: the ``neighbors``, the Hamming ``radius``, and that radius's ``recall`` on the audit sample."""

    neighbors: DataFrame
    radius: int
    recall: float


@dataclass(frozen=True)
class HashIndex:
    """A vector index over binary hash codes. ``rows`` holds the ``id``, ``vec`` and ``code`` of each vector."""

    rows: Staged
    quantizer: Quantizer

    @classmethod
    def build(
        cls, embeddings: DataFrame, sample_size: int = 8192, seed: int = 42
    ) -> HashIndex:
        """Fit a quantizer on at most ``sample_size`` rows of ``(vec_id, embedding)``, then index all rows.

        Rows are skipped if the id is null, or if the vector is null, empty, all zeros, or contains a null or
        non-finite value. Rows are deduplicated by id, keeping the smallest vector. The sample is drawn from vectors
        of the most common dimension, and vectors of different dimensions are searched separately. Other columns
        are not read, and an empty index returns no neighbors.
        """
        vectors = checkpoint(select_valid_vectors(embeddings))
        most_common = (
            vectors.groupBy(expr("size(vec) AS dim"))
            .count()
            .orderBy(desc("count"), "dim")
            .first()
        )
        sample = np.ones((1, 1))
        if most_common:
            randomized = vectors.where(f"size(vec) = {most_common.dim}").orderBy(
                expr(f"xxhash64({seed}L, id)"), "id"
            )
            sample = to_unit_matrix(randomized.limit(sample_size).toArrow()["vec"])
        quantizer = Quantizer.fit(sample, seed)
        return cls(_add_hash_codes(vectors, quantizer), quantizer)

    def search(self, queries: DataFrame, k: int = 5, recall: float = 0.97) -> Search:
        """Find the ``k`` nearest neighbors of each ``(vec_id, embedding)`` query, excluding its own id.

        The neighbors have columns ``query_id``, ``rank`` (1-based), ``vec_id``, ``score`` (exact cosine similarity)
        and ``hamming``. Ties are broken by the smaller id. Invalid queries return no rows. Queries with fewer than
        ``k`` candidates are retried with a larger radius, so a query only returns fewer than ``k`` neighbors if the
        index has too few eligible vectors.
        """
        if k < 1 or not 0 < recall <= 1:
            raise ValueError("k must be positive and recall in (0, 1]")
        pending = _add_hash_codes(select_valid_vectors(queries), self.quantizer)
        ground_truth = _select_top_k(
            self._in_shards(
                stage(audit_sample(pending.df, "id")), partial(_scan_shard, k=k)
            ),
            k,
        )
        distances = ground_truth.select("hamming").toArrow()["hamming"].to_numpy()
        radius = (
            int(np.quantile(distances, recall, method="higher"))
            if len(distances)
            else BITS
        )
        sample_recall = float(np.mean(distances <= radius)) if len(distances) else 1.0
        log.info(
            "a radius of %d holds %.3f of %d audited neighbours",
            radius,
            sample_recall,
            len(distances),
        )

        neighbors = ground_truth.limit(0)
        for probe_radius in [*range(radius, BITS, EXPANSION_FACTOR), BITS]:
            top_k = stage(_select_top_k(self._within(pending, probe_radius, k), k))
            if probe_radius == BITS or top_k.rows == k * pending.rows:
                break
            completed_ids = top_k.df.where(f"rank = {k}").select("query_id")
            neighbors = neighbors.unionByName(
                top_k.df.join(completed_ids, "query_id", "left_semi")
            )
            pending = stage(
                pending.df.join(completed_ids.toDF("id"), "id", "left_anti")
            )
        return Search(neighbors.unionByName(top_k.df), radius, sample_recall)

    def _within(self, queries: Staged, radius: int, k: int) -> DataFrame:
        """Return candidates for each query, including its ``k`` nearest vectors within the Hamming radius."""
        cells = ProbeCells.for_rows(
            self.rows.rows, radius, get_vectors_per_block(queries.df.sparkSession)
        )
        if cells.coverage > MAX_COVERAGE:
            return self._in_shards(queries, partial(_probe_shard, k=k, radius=radius))
        kernel = partial(
            _search_by_dimension, kernel=partial(_probe_cell, cells=cells, k=k)
        )
        return cells.meet(queries.df, self.rows.df, kernel, NEIGHBOR_SCHEMA)

    def _in_shards(self, queries: Staged, kernel: Kernel) -> DataFrame:
        spark = queries.df.sparkSession
        grid = TileGrid.covering(
            spark, queries.rows, self.rows.rows, get_vectors_per_block(spark)
        )
        tiled_inputs = [
            grid.spread_left(queries.df, "id"),
            grid.spread_right(self.rows.df, "id"),
        ]
        return map_tiles(
            tiled_inputs,
            grid.tiles,
            partial(_search_by_dimension, kernel=kernel),
            NEIGHBOR_SCHEMA,
        )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    top_k = top_n(candidates, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k.select("query_id", "rank", "vec_id", "score", "hamming")


def _add_hash_codes(vectors: DataFrame, quantizer: Quantizer) -> Staged:
    @arrow_udf("long")
    def quantize(batch: pa.Array) -> pa.Array:
        dims = batch.value_lengths().to_numpy()
        codes = np.empty(len(batch), np.int64)
        for dim in np.unique(dims):
            codes[dims == dim] = quantizer.codes(
                to_unit_matrix(batch.filter(dims == dim))
            )
        return pa.array(codes)

    return stage(vectors.withColumn("code", quantize("vec")))


def _search_by_dimension(
    queries: pa.Table, shard: pa.Table, kernel: Kernel
) -> Iterator[dict]:
    query_dims, shard_dims = (
        pc.list_value_length(table["vec"]).to_numpy() for table in (queries, shard)
    )
    for dim in np.intersect1d(query_dims, shard_dims):
        yield from kernel(
            queries.filter(query_dims == dim),
            shard.filter(shard_dims == dim).sort_by("id"),
        )


def _probe_shard(
    queries: pa.Table, shard: pa.Table, k: int, radius: int
) -> Iterator[dict]:
    ids, codes = columns(shard, "id", "code")
    tables = SubstringTables(codes, radius)
    index_vectors = to_unit_matrix(shard["vec"])
    neighbor_idx, scores = [], []
    for query_id, code, query_vector in zip(
        *columns(queries, "id", "code"), to_unit_matrix(queries["vec"])
    ):
        candidate_idx = tables.within(code)
        candidate_idx = candidate_idx[ids[candidate_idx] != query_id]
        # Unlike BLAS, einsum scores identical vectors the same regardless of position, so ties can be broken by id.
        cosines = np.einsum("ij,j->i", index_vectors[candidate_idx], query_vector)
        top_k = np.argsort(-cosines, kind="stable")[:k]
        neighbor_idx.append(candidate_idx[top_k])
        scores.append(cosines[top_k])
    query_idx = np.repeat(np.arange(queries.num_rows), list(map(len, neighbor_idx)))
    yield _build_neighbor_columns(
        queries, query_idx, shard, np.concatenate(neighbor_idx), np.concatenate(scores)
    )


def _probe_cell(
    queries: pa.Table, block: pa.Table, cells: ProbeCells, k: int
) -> Iterator[dict]:
    (query_ids, query_codes), (ids, codes) = columns(queries, "id", "code"), columns(
        block, "id", "code"
    )
    query_vectors = to_unit_matrix(queries["vec"])
    index_vectors = to_unit_matrix(block["vec"])
    for pairs in cells.within(block["cell"][0].as_py(), query_codes, codes):
        query_idx, candidate_idx = np.compress(
            query_ids[pairs[0]] != ids[pairs[1]], pairs, axis=1
        )
        cosines = np.empty(len(candidate_idx))
        for batch in row_slices(len(candidate_idx), index_vectors.shape[1]):
            cosines[batch] = np.einsum(
                "ij,ij->i",
                index_vectors[candidate_idx[batch]],
                query_vectors[query_idx[batch]],
            )
        top_k = np.lexsort((candidate_idx, -cosines, query_idx))[
            run_positions(np.bincount(query_idx)) < k
        ]
        yield _build_neighbor_columns(
            queries, query_idx[top_k], block, candidate_idx[top_k], cosines[top_k]
        )


def _scan_shard(queries: pa.Table, shard: pa.Table, k: int) -> Iterator[dict]:
    query_vectors = to_unit_matrix(queries["vec"])
    index_vectors = to_unit_matrix(shard["vec"])
    for batch in row_slices(len(query_vectors), len(index_vectors)):
        cosines = query_vectors[batch] @ index_vectors.T
        cosines[queries["id"].to_numpy()[batch, None] == shard["id"].to_numpy()] = (
            -np.inf
        )
        top_k = pop_top_n_indices(cosines.copy(), k)
        query_idx = np.nonzero(top_k >= 0)[0]
        neighbor_idx = top_k[top_k >= 0]
        yield _build_neighbor_columns(
            queries,
            batch.start + query_idx,
            shard,
            neighbor_idx,
            cosines[query_idx, neighbor_idx],
        )


def _build_neighbor_columns(
    queries: pa.Table,
    query_idx: np.ndarray,
    shard: pa.Table,
    neighbor_idx: np.ndarray,
    scores: np.ndarray,
) -> dict:
    (query_ids, query_codes), (ids, codes) = columns(queries, "id", "code"), columns(
        shard, "id", "code"
    )
    distances = hamming_distance(query_codes[query_idx], codes[neighbor_idx])
    return {
        "query_id": query_ids[query_idx],
        "vec_id": ids[neighbor_idx],
        "score": scores,
        "hamming": distances,
    }
