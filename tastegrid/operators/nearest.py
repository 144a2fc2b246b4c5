"""K-nearest-neighbor search over ``(id, vec)`` points, returning ``(id, rank, neighbor_id, distance)``."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tastegrid.functions.arrays import (
    columns,
    lengths,
    pop_top_n_indices,
    row_slices,
    to_matrix,
)
from tastegrid.operators.decomposition import Summary, Svd
from tastegrid.plans.audit import (
    audit_sample,
    search_until_recall,
    skip_low_recall_searches,
    iter_search_widths,
)
from tastegrid.plans.limits import (
    get_vectors_per_block,
    get_parallelism,
    num_chunks,
    get_rows_per_task,
)
from tastegrid.plans.ranking import top_n
from tastegrid.plans.staging import Staged, checkpoint, stage
from tastegrid.plans.tiles import TileGrid, map_tiles

NEIGHBOR_SCHEMA = "id long, neighbor_id long, distance double"

# Initial approximate search settings: the number of Z-order curves and the chunk size (points compared together).
FIRST_CURVES = 4
FIRST_STRETCH = 1024

# Chunk size multipliers, tried before adding curves: each curve shuffles all points, but larger chunks reuse the sort.
STRETCH_FACTORS = (1, 2, 4, 8, 16)

# Curves use the principal components that explain this fraction of the variance, up to a maximum number of axes.
CURVE_ENERGY = 0.99
MOST_CURVE_AXES = 16


def nearest_points(queries: Staged, points: Staged, k: int) -> DataFrame:
    """Find the exact ``k`` nearest neighbors of each query by blockwise comparison, excluding self-matches."""
    spark = points.df.sparkSession
    grid = TileGrid.covering(
        spark, queries.rows, points.rows, get_vectors_per_block(spark)
    )
    inputs = [grid.spread_left(queries.df, "id"), grid.spread_right(points.df, "id")]
    return _rank_neighbors(
        map_tiles(inputs, grid.tiles, partial(_nearest_in_block, k=k), NEIGHBOR_SCHEMA),
        k,
    )


def approximate_nearest_points(
    points: DataFrame, k: int, recall: float = 0.94, seed: int = 42
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbors of each point, with exact distances, using a few sorts.

    Points are sorted along several randomly rotated and shifted Z-order curves, and compared only with other
    points in the same chunk (Zhang, Li and Jestes, 2012). Chunks have a fixed size, so dense regions and
    duplicates add no extra cost. The chunk size is doubled, and then curves are added, until the target
    ``recall`` is reached against an exact search on a sample.
    """
    staged = stage(points.select("id", "vec"))
    sample = stage(audit_sample(staged.df, "id"))
    ground_truth = nearest_points(sample, staged, k)
    if not staged.rows:
        return ground_truth
    shape = Summary.of(sample.df)
    (sample_ids,) = columns(sample.df.select("id").toArrow(), "id")

    def iter_searches() -> Iterator[Callable[..., DataFrame]]:
        for attempt, chunk_size in enumerate(
            iter_search_widths(FIRST_STRETCH, 2 * staged.rows, 2)
        ):
            chunk_size = max(chunk_size, 2 * k)
            sorted_df = checkpoint(
                _along_curves(
                    staged, shape, FIRST_CURVES * (2 * attempt + 1), chunk_size, seed
                )
            )
            yield from (
                partial(_find_nearest_in_chunks, sorted_df, k, chunk_size * factor)
                for factor in STRETCH_FACTORS
            )

    searches = skip_low_recall_searches(
        iter_searches(),
        lambda search: search(sample_ids),
        ground_truth,
        "-distance",
        recall,
    )
    return search_until_recall(
        (search() for search in searches), ground_truth, "-distance", recall
    )


def _along_curves(
    points: Staged, shape: Summary, num_curves: int, chunk_size: int, seed: int
) -> DataFrame:
    spark = points.df.sparkSession
    svd = Svd.of(shape.factor[1:, 1:])
    axes = svd.right[:, : min(MOST_CURVE_AXES, svd.rank_for(CURVE_ENERGY))]
    # A cell size of 1/65536 of the largest standard deviation leaves 16 bits for outliers on either side.
    cell_size = (svd.values[0] / np.sqrt(shape.count) or 1.0) / 2**16
    origin = shape.mean

    def add_sort_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coordinates = (
                (to_matrix(batch["vec"], len(origin)) - origin) @ axes / cell_size
            )
            for curve_id in range(num_curves):
                yield batch.append_column(
                    "place", _compute_z_order_keys(coordinates, curve_id, seed)
                )

    num_partitions = max(
        min(get_parallelism(spark), points.rows // chunk_size),
        num_chunks(points.rows * num_curves, get_rows_per_task(spark)),
    )
    keyed_df = points.df.mapInArrow(
        add_sort_keys, "id long, vec array<double>, place binary"
    )
    return (
        keyed_df.repartitionByRange(num_partitions, "place", "id")
        .sortWithinPartitions("place", "id")
        .select("id", "vec")
    )


def _find_nearest_in_chunks(
    sorted_df: DataFrame, k: int, chunk_size: int, query_ids: np.ndarray | None = None
) -> DataFrame:
    """Find each point's nearest neighbors within its chunks, optionally limiting the queries to ``query_ids``."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, chunk_size):
            # Deduplicate by id: a chunk that spans two curves can contain the same point twice.
            ids, unique_indices = np.unique(columns(chunk, "id")[0], return_index=True)
            chunk = chunk.take(unique_indices)
            queries = (
                chunk if query_ids is None else chunk.filter(np.isin(ids, query_ids))
            )
            yield from map(pa.record_batch, _nearest_in_block(queries, chunk, k))

    candidates = sorted_df.mapInArrow(search_partition, NEIGHBOR_SCHEMA)
    return _rank_neighbors(
        candidates.repartition("id").dropDuplicates(["id", "neighbor_id"]), k
    )


def _compute_z_order_keys(
    coordinates: np.ndarray, curve_id: int, seed: int
) -> pa.Array:
    """Build sort keys from the curve id followed by the interleaved bits of the rotated and shifted coordinates."""
    rng = np.random.default_rng([seed, curve_id])
    n, dim = coordinates.shape
    scaled_rotation = (
        np.linalg.qr(rng.standard_normal((dim, dim)))[0] * 2 ** rng.random()
    )
    cells = np.clip(
        coordinates @ scaled_rotation + rng.uniform(2**30, 3 * 2**30, dim), 0, 2**32 - 1
    ).astype(">u4")
    bits = (
        np.unpackbits(cells.view(np.uint8))
        .reshape(n, dim, 32)
        .transpose(0, 2, 1)
        .reshape(n, 32 * dim)
    )
    keys = np.hstack([np.full((n, 1), curve_id, np.uint8), np.packbits(bits, axis=1)])
    return pa.Array.from_buffers(
        pa.binary(keys.shape[1]), n, [None, pa.py_buffer(keys)]
    ).cast(pa.binary())


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    """Yield chunks of ``chunk_size`` consecutive rows. The last chunk also includes any remaining rows."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        while table.num_rows >= 2 * chunk_size:
            yield table.slice(0, chunk_size)
            table = table.slice(chunk_size)
        pending = table.to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _nearest_in_block(queries: pa.Table, points: pa.Table, k: int) -> Iterator[dict]:
    if not (queries.num_rows and points.num_rows):
        return
    (query_ids,), (point_ids,) = columns(queries, "id"), columns(points, "id")
    a = to_matrix(queries["vec"])
    b = to_matrix(points["vec"])
    # Select neighbors with one matrix product of median-centered vectors, then compute distances by direct subtraction.
    origin = np.median(b, axis=0)
    left = np.column_stack([a - origin, np.ones(len(a))])
    right = np.vstack([(b - origin).T, -(lengths(b - origin) ** 2) / 2])
    top_indices = np.vstack(
        [
            pop_top_n_indices(left[rows] @ right, k + 1)
            for rows in row_slices(len(a), len(b))
        ]
    )
    query_idx, rank_idx = np.nonzero(
        (top_indices >= 0) & (point_ids[top_indices] != query_ids[:, None])
    )
    point_idx = top_indices[query_idx, rank_idx]
    yield {
        "id": query_ids[query_idx],
        "neighbor_id": point_ids[point_idx],
        "distance": lengths(a[query_idx] - b[point_idx]),
    }


def _rank_neighbors(pairs: DataFrame, k: int) -> DataFrame:
    return top_n(pairs, ["id"], ["distance", "neighbor_id"], k).selectExpr(
        "id", "rank", "neighbor_id", "distance"
    )
