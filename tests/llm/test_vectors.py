from itertools import combinations, product

import numpy as np
import pytest

from tastegrid.llm import neighbors, vector_duplicates
from tastegrid.llm.buckets import compare_blocks
from tastegrid.llm.cap_filters import BLOCKS, WIDTH, CapFilters
from tastegrid.llm.embeddings import normalize_rows
from tastegrid.llm.hamming import Quantizer, SubstringTables, hamming_distance
from tastegrid.llm.neighbors import HashIndex
from tastegrid.llm.probe_cells import TABLES, ProbeCells
from tastegrid.llm.vector_duplicates import find_duplicate_vectors
from tastegrid.plans.limits import BLOCK_VECTORS
from tastegrid.plans.staging import create_small_table
from tests.llm import brute_force, made_up
from tests.support import assert_same_rows


def test_list_decoding_returns_exactly_the_filters_meeting_threshold():
    filters = CapFilters(6, 0.33, 1, seed=1)
    points = normalize_rows(np.random.default_rng(0).standard_normal((50, WIDTH)))
    dot_products = (
        points
        @ np.array(
            [np.concatenate(codewords) for codewords in product(*filters.codebooks(0))]
        ).T
    )
    expected = np.argwhere(dot_products >= 0.33)
    assert dot_products.shape[1] == 6**BLOCKS
    np.testing.assert_array_equal(np.column_stack(filters.decode(points, 0)), expected)


@pytest.mark.parametrize("dim", [2, 64, 300])
def test_pairs_at_the_threshold_share_a_filter(dim):
    rng = np.random.default_rng(0)
    filters = CapFilters.designed(100_000, 0.98, 1e-5, seed=3)
    first = normalize_rows(rng.standard_normal((3000, dim)))
    second = np.array(
        [made_up.make_vector_at_cosine(rng, vector, 0.98) for vector in first]
    )
    shared = set(zip(*filters.passed(first))) & set(zip(*filters.passed(second)))
    assert len({row for row, _ in shared}) == len(first)


def make_vector_rows() -> list[tuple]:
    rng = np.random.default_rng(0)
    vectors = list(normalize_rows(rng.standard_normal((120, 24))))
    vectors += [vectors[0]] * 40 + [
        made_up.make_vector_at_cosine(rng, vectors[0], rng.uniform(0.985, 0.995))
        for _ in range(70)
    ]
    vectors += [
        made_up.make_vector_at_cosine(rng, vectors[n], 0.98 + (-1) ** n * 1e-4) * n
        for n in range(1, 21)
    ]
    for _ in range(12):
        vectors.append(
            made_up.make_vector_at_cosine(rng, normalize_rows(vectors[-1]), 0.985)
        )
    rows = [(vector.tolist(), int(n % 10 == 9)) for n, vector in enumerate(vectors)]
    rows += [(vectors[0].tolist(), None)] * 2 + [
        (vector, 0) for vector in made_up.INVALID_VECTORS * 2
    ]
    return [
        (int(vec_id), *row) for vec_id, row in zip(rng.permutation(len(rows)), rows)
    ]


def test_degrees_and_components_match_brute_force(either_spark):
    rows = [*make_vector_rows(), (1000, [1.0, 2.0], 0), (1001, [2.0, 4.1], 0)]
    vectors = brute_force.unit_vectors([row for row in rows if row[2] is not None])
    labels = {r[0]: r[2] for r in rows}
    candidate_pairs = [
        (a, b)
        for a, b in combinations(vectors, 2)
        if (labels[a], len(vectors[a])) == (labels[b], len(vectors[b]))
    ]
    edges = [(a, b) for a, b in candidate_pairs if vectors[a] @ vectors[b] >= 0.98]
    roots = brute_force.components(labels, edges)
    degrees = np.bincount(np.ravel(edges))
    expected = [
        (vec_id, degrees[vec_id], root, vec_id == root)
        for vec_id, root in roots.items()
    ]
    actual = find_duplicate_vectors(
        made_up.create_embeddings_df(
            either_spark, [*rows, *rows[:5], (None, *rows[0][1:])]
        )
    ).collect()
    assert brute_force.in_any_order(actual) == brute_force.in_any_order(
        [*expected, (None, 0, None, True)]
    )


def test_large_near_duplicate_clusters_get_exact_counts_without_all_pairs_comparison(
    tight_spark, monkeypatch
):
    rng = np.random.default_rng(0)
    center = normalize_rows(rng.standard_normal(24))
    cosines = [0.97, 0.981, 0.9949, 0.9951, *rng.uniform(0.9999, 0.99999, 996)]
    unit_vectors = np.array(
        [made_up.make_vector_at_cosine(rng, center, cosine) for cosine in cosines]
    )
    labels = np.arange(1000) // 800
    unit_vectors[10:20] = unit_vectors[9]
    norms = [1.0] * 20 + [1e-300, 1e300, *rng.uniform(0.5, 2, 978)]
    rows = [
        (n, (unit_vectors[n] * norms[n]).tolist(), int(labels[n])) for n in range(1000)
    ]
    embeddings_df = create_small_table(
        tight_spark, rows, "vec_id long, embedding array<double>, label int"
    )

    shuffled_row_counts = []

    def compare_blocks_spy(blocks_df, *args, **kwargs):
        shuffled_row_counts.append(
            blocks_df.selectExpr("sum(last_partner - first_partner + 1)").first()[0]
        )
        return compare_blocks(blocks_df, *args, **kwargs)

    monkeypatch.setattr(vector_duplicates, "compare_blocks", compare_blocks_spy)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    roots = brute_force.components(
        range(1000), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    expected = [
        (n, adjacency[n].sum() - 1, roots[n], roots[n] == n) for n in range(1000)
    ]
    assert (
        sorted(map(tuple, find_duplicate_vectors(embeddings_df).collect())) == expected
    )
    # An all-pairs comparison in blocks of 16 would shuffle each vector about 40 times.
    assert sum(shuffled_row_counts) < 10 * len(rows)


@pytest.mark.parametrize("n_codes", [1, 300, 40_000])
@pytest.mark.parametrize("radius", [0, 3, 11, 26, 64])
def test_probing_retrieves_exactly_the_codes_within_the_radius(n_codes, radius):
    rng = np.random.default_rng(radius)
    bit_flips = (
        np.packbits(rng.random((n_codes, 64)) < rng.random((n_codes, 1)) / 2, axis=1)
        .view(np.int64)
        .ravel()
    )
    query = np.int64(-0x123456789ABCDEF)
    expected = np.flatnonzero(hamming_distance(bit_flips, 0) <= radius)
    np.testing.assert_array_equal(
        SubstringTables(bit_flips ^ query, radius).within(query), expected
    )


def test_learned_rotation_reduces_quantization_error():
    sample = normalize_rows(
        np.random.default_rng(0).standard_normal((2000, 100))
        * np.geomspace(1, 0.01, 100)
    )
    quantizer = Quantizer.fit(sample, seed=1)
    np.testing.assert_allclose(
        quantizer.projection.T @ quantizer.projection, np.eye(64), atol=1e-9
    )
    assert (
        np.abs(sample @ quantizer.projection).sum() > 1.2 * np.abs(sample[:, :64]).sum()
    )


def test_search_meets_target_recall_with_exact_scores_and_breaks_ties_by_id(
    either_spark,
):
    rows = make_vector_rows()
    vectors = brute_force.unit_vectors(rows)
    embeddings_df = made_up.create_embeddings_df(
        either_spark, [*rows, *rows[:9], (1000, [1.0], 0)]
    )
    result = HashIndex.build(embeddings_df).search(
        embeddings_df.where("vec_id % 5 = 0")
    )
    matches_by_query = {query: [] for query in vectors if query % 5 == 0}
    for row in sorted(result.neighbors.collect()):
        assert row.score == pytest.approx(
            vectors[row.query_id] @ vectors[row.vec_id], abs=1e-12
        )
        matches_by_query[row.query_id].append((-row.score, row.vec_id))
    assert all(
        len(matches) == 5 and matches == sorted(matches)
        for matches in matches_by_query.values()
    )
    hits = [
        vec_id in brute_force.nearest(vectors, query, 5)
        for query, matches in matches_by_query.items()
        for _, vec_id in matches
    ]
    assert min(np.mean(hits), result.recall) >= 0.95


def test_search_widens_radius_for_queries_with_too_few_candidates(spark):
    embeddings_df = made_up.create_embeddings_df(spark, make_vector_rows())
    result = HashIndex.build(embeddings_df).search(embeddings_df, k=3, recall=0.4)
    assert result.radius < 16
    assert result.neighbors.count() == 3 * len(
        brute_force.unit_vectors(make_vector_rows())
    )


def test_index_smaller_than_k_returns_all_other_vectors(spark):
    embeddings_df = made_up.create_embeddings_df(
        spark, [(0, [1.0, 0.0], 0), (1, [-1.0, 0.0], 0), (2, [0.0, 3.0], None)]
    )
    actual = (
        HashIndex.build(embeddings_df)
        .search(embeddings_df.where("vec_id = 0"))
        .neighbors.drop("hamming")
        .collect()
    )
    assert sorted(map(tuple, actual)) == [(0, 1, 2, 0.0), (0, 2, 1, -1.0)]


def test_queries_match_vectors_of_the_same_dimension(spark):
    rng = np.random.default_rng(0)
    rows = [
        (n, rng.standard_normal(64 if n < 100 else 32).tolist(), 0) for n in range(160)
    ]
    embeddings_df = made_up.create_embeddings_df(spark, rows)
    actual = (
        HashIndex.build(embeddings_df)
        .search(embeddings_df.where("vec_id % 10 = 0"))
        .neighbors.collect()
    )
    expected = set()
    for vectors in map(brute_force.unit_vectors, (rows[:100], rows[100:])):
        expected |= {
            (query, n)
            for query in vectors
            if query % 10 == 0
            for n in brute_force.nearest(vectors, query, 5)
        }
    assert len(actual) == len(expected)
    assert len({(row.query_id, row.vec_id) for row in actual} & expected) >= 0.95 * len(
        expected
    )


def pairs_from_all_cells(
    cells: ProbeCells, probe_fn, queries: np.ndarray, codes: np.ndarray
) -> list[tuple]:
    pairs = []
    for table in range(TABLES):
        cell_ids = (table << cells.bits) + (codes >> 16 * table) % 2**cells.bits
        for cell_id in np.unique(cell_ids):
            code_indices = np.flatnonzero(cell_ids == cell_id)
            for query_indices, positions in probe_fn(
                int(cell_id), queries, codes[code_indices]
            ):
                pairs += zip(query_indices.tolist(), code_indices[positions].tolist())
    return sorted(pairs)


@pytest.mark.parametrize("bits", [0, 5, 16])
@pytest.mark.parametrize("radius", [0, 2, 9, 26, 64])
def test_probe_cells_return_each_pair_within_radius_once(bits, radius):
    rng = np.random.default_rng(radius)
    cells = ProbeCells(bits, radius, 100)
    bit_flips = (
        np.packbits(rng.random((300, 64)) < rng.random((300, 1)) ** 2 / 2, axis=1)
        .view(np.int64)
        .ravel()
    )
    codes = bit_flips ^ np.int64(-0x123456789ABCDEF)
    expected = np.argwhere(hamming_distance(codes[:20, None], codes) <= radius).tolist()
    assert pairs_from_all_cells(cells, cells.within, codes[:20], codes) == list(
        map(tuple, expected)
    )


@pytest.mark.parametrize("n_copies", [0, 1500])
def test_cell_search_prunes_clustered_vectors_and_matches_sharded_search(
    spark, monkeypatch, n_copies
):
    rng = np.random.default_rng(0)
    vectors = [
        made_up.make_vector_at_cosine(rng, center, 0.995)
        for center in normalize_rows(rng.standard_normal((200, 64))).repeat(15, 0)
    ]
    rows = [
        (n, vector.tolist(), 0)
        for n, vector in enumerate(vectors + vectors[:1] * n_copies)
    ]

    def build_and_search(session):
        embeddings_df = made_up.create_embeddings_df(session, rows)
        index = HashIndex.build(embeddings_df)
        return index, index.search(embeddings_df.where("vec_id % 50 = 0"), recall=1.0)

    _, shard_result = build_and_search(spark)
    session = spark.newSession()
    grid_shapes = []
    original_covering = neighbors.TileGrid.covering
    session.conf.set(BLOCK_VECTORS, "16")
    monkeypatch.setattr(
        neighbors.TileGrid,
        "covering",
        lambda *shape: grid_shapes.append(shape) or original_covering(*shape),
    )
    index, cell_result = build_and_search(session)
    assert_same_rows(cell_result.neighbors.toArrow(), shard_result.neighbors.toArrow())
    # Only the recall audit builds a tile grid.
    assert len(grid_shapes) == 1

    unit_vectors = brute_force.unit_vectors(rows)
    expected = {
        (query, n)
        for query in range(0, len(rows), 50)
        for n in brute_force.nearest(unit_vectors, query, 5)
    }
    assert (
        set(map(tuple, cell_result.neighbors.select("query_id", "vec_id").collect()))
        == expected
    )
    codes = index.quantizer.codes(np.array(vectors))
    cells = ProbeCells.for_rows(len(rows), cell_result.radius, 16)
    assert len(
        pairs_from_all_cells(cells, cells.entries, codes[::50], codes)
    ) < 0.05 * len(codes[::50]) * len(codes)
