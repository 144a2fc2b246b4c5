import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tastegrid.llm import near_duplicates
from tastegrid.llm.buckets import assign_cross_family_blocks, compare_blocks
from tastegrid.llm.components import connected_components
from tastegrid.llm.darts import compute_signatures, hash_weighted_shingles
from tastegrid.llm.shared_keys import KeyExchange
from tastegrid.llm.substrings import remove_repeated_spans, drop_repeated_passages
from tastegrid.llm.texts import VERBATIM_TABLE, Words
from tastegrid.plans.staging import create_small_table
from tests.llm import brute_force, made_up


def replace_random_words(words: list[str], seed: int, n_edits: int) -> str:
    positions = set(random.Random(seed).sample(range(len(words)), n_edits))
    return " ".join(
        f"new{seed}" if n in positions else word for n, word in enumerate(words)
    )


def test_word_hashes_match_only_for_equal_words():
    words = ["a" * n + suffix for n in range(1, 40) for suffix in ("", "b", "\0", "é")]
    words += ["12345678abcdefgh", "abcdefgh12345678"]
    hashes = (
        Words.of(pa.array([" ".join(words), None, "\n".join(words)]), VERBATIM_TABLE)
        .hashes()
        .reshape(2, -1)
    )
    assert len(set(hashes[0])) == len(words)
    assert (hashes[0] == hashes[1]).all()


def make_passage_rows() -> list[tuple]:
    passage = made_up.words(1, 120)
    other_passage = made_up.words(2, 60)
    texts = [
        " ".join(passage),
        f"{made_up.make_text(3, 7)} {' '.join(passage[10:59])} {made_up.make_text(4, 9)}",
        f"{made_up.make_text(5, 7)}\n"
        + "\t\n".join(passage[10:60])
        + f" {made_up.make_text(6, 9)}",
        " ".join(passage).upper(),
        " ".join(other_passage + other_passage),
        " ".join(passage[:30] + passage[90:]),
        " ".join(passage[95:] + made_up.words(3, 7) + passage[10:28]),
        "again " * 70,
        *(" ".join(made_up.words(n, 80, vocabulary=2)) for n in range(6)),
        *(
            f"{made_up.make_text(n, n % 9)} {' '.join(passage[n % 40 :])}"
            for n in range(100, 140)
        ),
    ]
    return [
        *enumerate(texts),
        (9101, " ".join(other_passage)),
        *made_up.make_edge_case_documents(),
    ]


@pytest.mark.parametrize(
    ("session", "window", "doublings"),
    [("spark", 50, 2), ("tight_spark", 50, 2), ("spark", 7, 3), ("spark", 9, 0)],
)
def test_span_removal_matches_brute_force(request, session, window, doublings):
    rows = make_passage_rows()
    result = remove_repeated_spans(
        made_up.create_documents_df(request.getfixturevalue(session), rows),
        window,
        doublings,
    ).collect()
    actual = [
        (row.doc_id, row.n_words, tuple(brute_force.tokenize_whitespace(row.text)))
        for row in result
    ]
    assert brute_force.in_any_order(actual) == brute_force.in_any_order(
        brute_force.remove_duplicate_passages(rows, window)
    )
    assert [row.n_words - row.n_removed for row in result] == [
        len(words) for _, _, words in actual
    ]


def test_passage_removal_preserves_whitespace_and_schema_and_drops_emptied_documents(
    spark,
):
    rows = [(1, "a b c"), (2, " x\n\na  b\nc \ty\n"), (3, "a b c"), (4, None), (5, " ")]
    docs_df = made_up.create_documents_df(spark, rows).selectExpr("*", "99L AS n_chars")
    result_df = drop_repeated_passages(docs_df, window=3)
    assert result_df.dtypes == docs_df.dtypes
    assert sorted(
        map(tuple, result_df.select("doc_id", "text", "n_chars", "rest").collect())
    ) == [
        (1, "a b c", 5, "rest"),
        (2, " x\n\ny\n", 6, "rest"),
        (4, None, 99, "rest"),
        (5, " ", 1, "rest"),
    ]


def test_all_levels_reuse_one_text_shuffle(tight_spark, tmp_path):
    made_up.create_documents_df(tight_spark, make_passage_rows()[:3]).write.parquet(
        str(tmp_path / "docs")
    )
    result_df = remove_repeated_spans(tight_spark.read.parquet(str(tmp_path / "docs")))
    result_df.collect()
    assert (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ReusedExchange")
        == 2
    )


@pytest.mark.parametrize("spare_first", [False, True])
def test_multi_hop_key_exchange_finds_shared_keys(spark, spare_first):
    def hash_words(batch):
        words = Words.of(batch["text"], VERBATIM_TABLE)
        return batch["owner"].to_numpy()[words.rows()], words.hashes()

    word_sets = {owner: set(made_up.words(owner, 20)) for owner in range(-5, 60)}
    texts_df = create_small_table(
        spark,
        [(owner, " ".join(word_set)) for owner, word_set in word_sets.items()],
        "owner long, text string",
    )
    exchange = KeyExchange(23, 100, spare_first=spare_first, fan_out=3)
    assert exchange.spans == [9, 3, 1]
    shared_key_counts = {
        row.owner: len(row.keys) // 8
        for row in exchange.shared(texts_df.repartition(3), hash_words).collect()
    }
    for owner, word_set in word_sets.items():
        other_sets = [
            other_set
            for other_owner, other_set in word_sets.items()
            if other_owner < owner or other_owner > owner and not spare_first
        ]
        assert shared_key_counts.get(owner, 0) == len(
            word_set & set().union(*other_sets)
        )


def test_signature_match_rate_approximates_weighted_jaccard():
    words = made_up.words(1, 3000)
    texts = [
        "a a a a a a b",
        "a a b b b b b",
        "a b",
        " ".join(words),
        " ".join(words[:2000]),
        "c",
    ]
    signatures = compute_signatures(*hash_weighted_shingles(pa.array(texts), 1), 2000)
    shingles = [brute_force.shingles(text, 1) for text in texts]
    expected = [
        [brute_force.weighted_jaccard(a, b) for b in shingles] for a in shingles
    ]
    np.testing.assert_allclose(
        (signatures[:, None] == signatures).mean(axis=2), expected, atol=0.04
    )
    np.testing.assert_array_equal(
        compute_signatures(*hash_weighted_shingles(pa.array(texts[2:3]), 1), 2000),
        signatures[2:3],
    )


def make_duplicate_rows() -> list[tuple]:
    base = made_up.words(1, 150)
    chain = made_up.words(2, 400)
    boilerplate = made_up.words(3, 100)
    texts = [
        *[" ".join(base)] * 30,
        *(replace_random_words(base, n, n % 7) for n in range(70)),
        *(" ".join(chain[n : n + 100]) for n in range(0, 300, 8)),
        *(
            " ".join(boilerplate + made_up.words(100 + n // 2, 12 + n % 20))
            for n in range(60)
        ),
        " ".join(made_up.words(4, 24)),
        " ".join(made_up.words(4, 20)),
        "Short, TEXT!",
        "short text",
        "text short",
    ]
    ids = random.Random(0).sample(range(len(texts)), len(texts))
    return [*zip(ids, texts), *made_up.make_edge_case_documents()]


def test_duplicate_clusters_match_brute_force(either_spark):
    rows = make_duplicate_rows()
    clusters = brute_force.find_duplicate_clusters(rows)
    expected = [
        (doc_id, clusters.get(doc_id), clusters.get(doc_id) == doc_id)
        for doc_id, _ in rows
    ]
    actual = near_duplicates.find_duplicate_classes(
        made_up.create_documents_df(either_spark, rows)
    ).collect()
    assert brute_force.in_any_order(actual) == brute_force.in_any_order(expected)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    rows = made_up.make_edge_case_documents()
    docs_df = made_up.create_documents_df(spark, rows)
    deduplicated_df = near_duplicates.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [*set(brute_force.find_duplicate_clusters(rows).values()), None, None]
    assert brute_force.in_any_order(
        deduplicated_df.select("doc_id").collect()
    ) == brute_force.in_any_order(zip(expected))


def test_rejects_out_of_range_threshold():
    with pytest.raises(ValueError, match="out of range"):
        replace(near_duplicates.SimilaritySettings(), threshold=0)


def test_connected_components_of_paths_stars_and_random_edges(spark):
    rng = random.Random(0)
    path = rng.sample(range(100), 100)
    edges = [*zip(path, path[1:]), *((999, n) for n in range(100, 200)), (5, 5)]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(130)]
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        create_small_table(spark, edges, "a long, b long")
    ).df.collect()
    assert sorted(map(tuple, actual)) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_skewed_family_is_compared_only_with_other_families(spark):
    def count_small_family_rows(rows, left, right):
        ids = rows["id"].to_numpy()
        return {
            "id": ids[right],
            "met": [int((ids[left] < 3).sum())] * len(right),
            "rows": [len(ids)] * len(right),
        }

    members_df = spark.range(2000).selectExpr(
        "id", "0L AS pivot", "1 AS weight", "least(id, 3) AS family"
    )
    actual = compare_blocks(
        assign_cross_family_blocks(members_df, 50),
        count_small_family_rows,
        "id long, met int, rows int",
    ).collect()
    assert sorted((row.id, row.met) for row in actual) == [(n, 3) for n in range(2000)]
    assert max(row.rows for row in actual) < 100
