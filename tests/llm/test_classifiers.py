import random

import numpy as np
import pyarrow as pa
import pytest

from tastegrid.llm.boosting import BoostingSettings, fit_forest
from tastegrid.llm.examples import (
    collect_examples,
    filter_below_threshold,
    score_documents,
)
from tastegrid.llm.factorization import (
    FactorizationMachine,
    FactorizationSettings,
    TermSets,
)
from tastegrid.llm.quality import STATISTICS, fit_quality, text_statistics
from tastegrid.llm.toxicity import ToxicityModel, fit_toxicity, hashed_terms
from tastegrid.plans.staging import create_small_table
from tests.llm import brute_force, made_up

LABELS_SCHEMA = "doc_id long, label int"

# Fictitious insults and group names.
INSULTS = ["snarfle", "glorp", "wumble", "zindle", "praxle"]
GROUPS = ["martians", "venusians", "jovians", "lunarians", "plutonians"]


def insult_with_group(seed: int) -> tuple[str, int]:
    """Generate a labeled text with two keywords. It is toxic only if one is an insult and the other a group name."""
    rng = random.Random(seed)
    first_pool = rng.choice([INSULTS, GROUPS])
    second_pool = rng.choice([INSULTS, GROUPS])
    keywords = (
        rng.sample(first_pool, 2)
        if first_pool is second_pool
        else [rng.choice(first_pool), rng.choice(second_pool)]
    )
    return " ".join(
        made_up.words(seed + 10_000, rng.randint(8, 25), 300) + keywords
    ), int(first_pool is not second_pool)


@pytest.mark.parametrize(("rank", "low", "high"), [(8, 0.97, 1.0), (0, 0.0, 0.65)])
def test_learning_term_interactions_requires_latent_factors(rank, low, high):
    texts, labels = map(np.array, zip(*map(insult_with_group, range(1500))))
    model = ToxicityModel.fit(
        hashed_terms(pa.array(texts[:1200])),
        labels[:1200],
        FactorizationSettings(rank=rank),
    )
    assert (
        low
        <= np.mean((model.scores(pa.array(texts[1200:])) >= 0.5) == labels[1200:])
        <= high
    )


def test_learns_interaction_between_rare_terms():
    def make_example(seed):
        keywords = [
            [INSULTS[0], GROUPS[0]],
            INSULTS[:1],
            GROUPS[:1],
            [],
            *[None] * 196,
        ][seed % 200]
        if keywords is None:
            return " ".join(made_up.words(seed, 75, 4600)), 0
        return " ".join(made_up.words(seed, 2, 4600) + keywords), int(
            len(keywords) == 2
        )

    texts, labels = map(np.array, zip(*map(make_example, range(12_000))))
    terms = hashed_terms(pa.array(texts))
    hashes, counts = np.unique(terms.flatten(), return_counts=True)
    rare_hashes = hashed_terms(pa.array([f"{INSULTS[0]} {GROUPS[0]}"])).flatten()
    assert np.sum(counts > counts[np.isin(hashes, rare_hashes)].max()) > 4096

    model = ToxicityModel.fit(terms, labels, FactorizationSettings(significance=np.inf))
    held_out_texts = pa.array([make_example(seed)[0] for seed in range(12_000, 12_005)])
    assert not model.machine.weights.any()
    assert (model.scores(held_out_texts) >= 0.5).tolist() == [
        True,
        False,
        False,
        False,
        False,
    ]


def test_linear_time_logit_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(
        0.3, rng.random(6), np.pad(rng.standard_normal((4, 5)), ((0, 0), (0, 1)))
    )
    term_sets = TermSets(
        np.array([0, 0, 0, 0]), np.array([0, 2, 3, 5]), np.array([7, 0])
    )
    pairwise_sum = sum(
        model.signs @ (model.factors[:, a] * model.factors[:, b])
        for a, b in [(0, 2), (0, 3), (2, 3)]
    )
    np.testing.assert_allclose(
        model.logits(term_sets),
        [0.3 + model.weights[[0, 2, 3, 5]].sum() + pairwise_sum / 7, 0.3],
    )


def test_detects_toxicity_at_end_of_long_text_and_keeps_edge_case_rows(spark):
    def make_document_text(doc_id, n_words):
        return made_up.make_text(doc_id, n_words) + (
            " " + " ".join(random.Random(doc_id).sample(INSULTS, 3))
            if doc_id % 4 == 0
            else ""
        )

    rows = [
        (i, make_document_text(i, 40 if i < 200 else 4000)) for i in range(212)
    ] + made_up.make_edge_case_documents(9001)
    labels = [(i, int(i % 4 == 0)) for i in range(200)] + [
        (None, 1),
        (3, None),
        (5, 7),
        (0, 1),
        (77_777, 1),
    ]
    docs_df = made_up.create_documents_df(spark, rows)
    filtered_df = filter_below_threshold(
        docs_df,
        fit_toxicity(docs_df, create_small_table(spark, labels, LABELS_SCHEMA)),
        0.5,
    )
    assert filtered_df.columns == docs_df.columns
    expected = [
        row for row in rows if not any(insult in (row[1] or "") for insult in INSULTS)
    ]
    assert brute_force.in_any_order(
        filtered_df.select("doc_id", "text").collect()
    ) == brute_force.in_any_order(expected)


def test_text_statistics_match_expected_values():
    actual = dict(
        zip(
            STATISTICS,
            text_statistics(pa.array([None, "Go go go 42\nGo go go 42\nend!", ""]))[1],
        )
    )
    expected = {
        "digits": 4 / 28,
        "stutter": 2 / 9,
        "distinct_words": 4 / 9,
        "repeated_lines": 1 / 3,
        "top_word": 3 / 9,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert not text_statistics(pa.array([None, ""], pa.string())).any()


def test_text_statistics_are_independent_of_batching():
    texts = pa.array([*made_up.EDGE_CASE_TEXTS, "again again", "again\nagain"])
    unbatched_statistics = [
        text_statistics(texts[i : i + 1])[0] for i in range(len(texts))
    ]
    np.testing.assert_array_equal(text_statistics(texts), unbatched_statistics)


def test_forest_learns_xor_and_matches_recursive_traversal():
    features = np.random.default_rng(0).random((3000, 4)).astype(np.float32)
    labels = ((features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)).astype(float)
    forest = fit_forest(features[:2400], labels[:2400], 0.0, BoostingSettings())
    assert np.mean((forest.logits(features[2400:]) > 0) == labels[2400:]) > 0.97

    def traverse_tree(row, tree, node=0):
        if node >= forest.features.shape[1]:
            return forest.leaves[tree, node - forest.features.shape[1]]
        is_above = row[forest.features[tree, node]] > forest.thresholds[tree, node]
        return traverse_tree(row, tree, 2 * node + (2 if is_above else 1))

    expected = [
        sum(traverse_tree(row, tree) for tree in range(len(forest.leaves)))
        for row in features[:20]
    ]
    np.testing.assert_allclose(forest.logits(features[:20]), expected)


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
@pytest.mark.parametrize("label", [None, 0, 1])
def test_single_class_or_null_labels_produce_constant_score(spark, fit, label):
    rows = made_up.make_edge_case_documents()
    docs_df = made_up.create_documents_df(spark, rows)
    scored_rows = score_documents(
        docs_df,
        fit(
            docs_df,
            create_small_table(spark, [(row[0], label) for row in rows], LABELS_SCHEMA),
        ),
    ).collect()
    assert brute_force.in_any_order(
        [row.doc_id] for row in scored_rows
    ) == brute_force.in_any_order(row[:1] for row in rows)
    (score,) = {round(row.score, 9) for row in scored_rows}
    assert (score > 0.5) == (fit is fit_quality if label is None else label == 1)


def test_collect_examples_respects_row_and_size_limits(spark):
    docs_df = made_up.create_documents_df(
        spark, [(i, made_up.make_text(i, 30)) for i in range(50)] * 2
    )
    labels_df = create_small_table(
        spark, [(i, i % 2) for i in range(500)], LABELS_SCHEMA
    )
    assert len(collect_examples(docs_df, labels_df, hashed_terms, "int", 20)[0]) == 20
    assert (
        200
        < len(
            collect_examples(docs_df, labels_df, hashed_terms, "int", 20, 300)[
                0
            ].flatten()
        )
        <= 300
    )
