"""Test the built-in queries and the corpus pipeline on sample, edge-case and empty tables."""

import hashlib
import re
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tastegrid.llm import queries, queries_sql
from tastegrid.llm.quality import fit_quality, text_statistics
from tastegrid.llm.tokens import load_tokenizer
from tastegrid.llm.toxicity import fit_toxicity, hashed_terms
from tests.llm import brute_force, made_up
from tests.support import ConcurrentQueryRunner, assert_same_rows

PER_DOCUMENT_QUERIES = [
    queries.license_notices,
    queries.quality_scores,
    queries.byte_token_digests,
    queries.toxicity_scores,
    queries.repeated_passages,
    queries.personal_data,
    queries.document_duplicates,
]
ALL_QUERIES = [
    corpus_pipeline.run,
    *PER_DOCUMENT_QUERIES,
    queries.embedding_duplicates,
    queries.nearest_embeddings,
    queries.packed_sequences,
]


def read(folder: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def contains_sensitive_data(text: str | None) -> bool:
    return bool(
        brute_force.find_pii_spans(text) or re.search(r'token = "\w{20}', text or "")
    )


@pytest.fixture(scope="module")
def folders(sample, tmp_path_factory) -> dict[str, str]:
    edge_case_tables = {
        "documents": made_up.make_edge_case_documents(),
        "labels": [
            (9000, 0, 0),
            (9001, None, None),
            (9100, 1, 0),
            (9100, 1, 0),
            (9007, 0, 1),
            (None, 1, 1),
        ],
        "embeddings": [
            (50 * i, vector, None) for i, vector in enumerate(made_up.INVALID_VECTORS)
        ],
    }
    # Add a chain of near-duplicate embeddings, split by one vector with a different label.
    edge_case_tables["embeddings"] += [
        (1000 + i, [np.cos(i / 6), np.sin(i / 6)], int(i == 7)) for i in range(12)
    ]
    paths = {"sample": sample.folder}
    long_text_tables = {
        **edge_case_tables,
        "documents": [(9000, made_up.make_text(905, 1000) * 450)],
    }
    for name, tables in {
        "odd": edge_case_tables,
        "long": long_text_tables,
        "empty": dict.fromkeys(edge_case_tables, []),
    }.items():
        paths[name] = str(tmp_path_factory.mktemp(name))
        for table, rows in tables.items():
            schema = pq.read_schema(Path(sample.folder, f"{table}.parquet"))
            records = [dict(zip(schema.names, row)) for row in rows]
            pq.write_table(
                pa.Table.from_pylist(records, schema), f"{paths[name]}/{table}.parquet"
            )
    return paths


@pytest.fixture(scope="module")
def result(spark, folders):
    def run_query(query, folder):
        return query(spark, folder).toArrow()

    with ConcurrentQueryRunner() as runner:
        cases = [
            (query, name)
            for query in ALL_QUERIES
            for name in folders
            if name != "long" or query in PER_DOCUMENT_QUERIES
        ]
        futures = {
            (query, name): runner.submit(run_query, query, folders[name])
            for query, name in cases
        }
        yield lambda query, name="sample": futures[query, name].result()


@pytest.fixture(scope="module")
def texts(sample) -> dict[int, str]:
    return {
        doc_id: text or ""
        for doc_id, text in read(sample.folder, "documents", "doc_id", "text")
    }


@pytest.mark.parametrize("query", ALL_QUERIES)
def test_empty_input_returns_no_rows_and_column_types_are_consistent(result, query):
    assert result(query, "empty").num_rows == 0
    assert (
        result(query, "empty").schema.types
        == result(query, "odd").schema.types
        == result(query).schema.types
    )


@pytest.mark.parametrize("name", ["sample", "odd", "long"])
@pytest.mark.parametrize("query", PER_DOCUMENT_QUERIES)
def test_returns_one_row_per_document(result, folders, query, name):
    actual = zip(result(query, name)["doc_id"].to_pylist())
    assert brute_force.in_any_order(actual) == brute_force.in_any_order(
        read(folders[name], "documents", "doc_id")
    )


@pytest.mark.parametrize("name", ["sample", "odd"])
@pytest.mark.parametrize(
    "query", [queries.repeated_passages, queries.embedding_duplicates]
)
def test_query_matches_reference_sql(result, folders, query, name):
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{folders[name]}/{table}.parquet'"
        )
    assert_same_rows(
        result(query, name),
        connection.sql(getattr(queries_sql, query.__name__.upper())).to_arrow_table(),
    )


def test_license_notices(result, texts):
    label_by_phrase = dict(zip(queries.BASE_PHRASES, ["cc-by", "gpl", "reserved"]))
    for row in result(queries.license_notices).to_pylist():
        text = texts[row["doc_id"]]
        matches = [
            (start, label_by_phrase[phrase])
            for phrase in label_by_phrase
            for start in brute_force.find_phrase_positions(text, phrase)
        ]
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        assert (row["first_word"], row["last_word"]) == (
            min(starts, default=None),
            max(starts, default=None),
        )
        assert (row["n_base"], row["base_labels"]) == (len(matches), ",".join(labels))
        assert set(labels) <= set(row["labels"].split(","))
        assert (0 < row["score"] <= 1) == bool(row["labels"])


@pytest.mark.parametrize(
    ("query", "column"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_classifiers_are_accurate_on_held_out_documents(result, sample, query, column):
    labels = dict(read(sample.folder, "labels", "doc_id", column))
    rows = result(query).to_pylist()
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in rows
    )
    eval_rows = [
        row for row in rows if row["held_out"] and labels.get(row["doc_id"]) is not None
    ]
    assert (
        np.mean([row["predicted"] == labels[row["doc_id"]] for row in eval_rows])
        >= 0.95
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row["predicted"] == label
                    for row in eval_rows
                    if labels[row["doc_id"]] == label
                ]
            )
            >= 0.7
        )


def assert_scores(actual: pa.Table, logits: dict[int, float], threshold: float) -> None:
    expected = 1 / (
        1 + np.exp([-logits[doc_id] for doc_id in actual["doc_id"].to_pylist()])
    )
    np.testing.assert_allclose(actual["score"], expected, atol=1e-6)
    np.testing.assert_array_equal(actual["predicted"], expected >= threshold)


def test_quality_scores_match_reference_tree_traversal(spark, sample, result, texts):
    labels_df = queries.read_training_labels(spark, sample.folder, "quality")
    forest = fit_quality(queries.read_documents(spark, sample.folder), labels_df).forest
    statistics = {
        doc_id: text_statistics(pa.array([text]))[0].tolist()
        for doc_id, text in texts.items()
    }
    assert_scores(
        result(queries.quality_scores),
        brute_force.forest_logits(forest, statistics),
        0.3,
    )


def test_toxicity_scores_match_reference_factorization_machine(
    spark, sample, result, texts
):
    labels_df = queries.read_training_labels(spark, sample.folder, "toxic")
    model = fit_toxicity(queries.read_documents(spark, sample.folder), labels_df)
    terms_by_doc = {
        doc_id: hashed_terms(pa.array([text]))[0].values.to_numpy()
        for doc_id, text in texts.items()
    }
    logits = {
        doc_id: brute_force.factorization_machine_logit(model, terms)
        for doc_id, terms in terms_by_doc.items()
    }
    assert_scores(result(queries.toxicity_scores), logits, 0.5)


def test_training_labels_exclude_held_out_documents(spark, sample):
    ids = [
        row.doc_id
        for row in queries.read_training_labels(spark, sample.folder, "toxic").collect()
    ]
    assert ids and all(zlib.crc32(str(doc_id).encode()) % 5 for doc_id in ids)


def test_byte_token_digests(result, texts):
    reference_encoding = brute_force.load_tiktoken_encoding(queries.BYTE_RANKS_FILE)
    for doc_id, *digests in map(
        dict.values, result(queries.byte_token_digests).to_pylist()
    ):
        ids = np.array(reference_encoding.encode_ordinary(texts[doc_id]), "<u4")
        assert digests == [
            len(ids),
            sha256(ids.tobytes()),
            sha256(texts[doc_id].encode()),
        ]


def test_personal_data(result, texts):
    for row in result(queries.personal_data).to_pylist():
        spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in brute_force.find_pii_spans(texts[row["doc_id"]])
        ]
        assert row["base_sha256"] == sha256(",".join(spans).encode())
        assert all(
            row[f"n_{kind}"] == sum(kind in span for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert set(spans) <= set(row["spans"].split(","))


def test_document_duplicates(result, texts):
    actual = {
        row["doc_id"]: row["class_id"]
        for row in result(queries.document_duplicates).to_pylist()
    }
    assert actual == brute_force.find_duplicate_clusters(list(texts.items()))


def test_nearest_embeddings(result, sample):
    vectors = brute_force.unit_vectors(
        read(sample.folder, "embeddings", "vec_id", "embedding")
    )
    expected = {
        (query_id, vec_id)
        for query_id in vectors
        if query_id % 50 == 0
        for vec_id in brute_force.nearest(vectors, query_id, 5)
    }
    actual = {
        (row["query_id"], row["vec_id"])
        for row in result(queries.nearest_embeddings).to_pylist()
    }
    assert len(actual) == len(expected)
    assert len(actual & expected) >= 0.95 * len(expected)


def test_packed_sequences(result, texts):
    chunks = result(queries.packed_sequences).to_pylist()
    tokenizer = load_tokenizer(queries.WORD_TOKENIZER_FILE)
    expected = []
    for doc_id, encoding in zip(
        texts,
        tokenizer.encode_batch_fast(list(texts.values()), add_special_tokens=False),
    ):
        ids = np.array([*encoding.ids, 1], "<u4")
        for i, chunk in enumerate(np.split(ids, range(4096, len(ids), 4096))):
            expected.append((doc_id, i, 4096 * i, len(chunk), zlib.crc32(chunk)))
    assert sorted(tuple(chunk.values())[:5] for chunk in chunks) == sorted(expected)
    assert (
        brute_force.assert_packed(chunks, 4096)
        <= 1.005 * sum(chunk["length"] for chunk in chunks) / 4096 + 1
    )


def collect_stage_outputs(spark, folder: str, tmp_path) -> dict[str, list[tuple]]:
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    expected_dtypes, outputs = docs_df.dtypes, {}
    for name, run_stage in corpus_pipeline.STAGES[:-1]:
        run_stage(spark, docs_df, folder).write.parquet(f"{tmp_path}/{name}.parquet")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}.parquet")
        assert docs_df.dtypes == expected_dtypes
        outputs[name] = read(tmp_path, name, "doc_id", "text")
    return outputs


def test_pipeline_stage_outputs_on_edge_case_data(spark, folders, result, tmp_path):
    outputs = collect_stage_outputs(spark, folders["odd"], tmp_path)
    to_multiset = brute_force.in_any_order
    toxic_ids = {
        row["doc_id"]
        for row in result(queries.toxicity_scores, "odd").to_pylist()
        if row["predicted"]
    }
    assert to_multiset(outputs["toxicity"]) == to_multiset(
        row for row in made_up.make_edge_case_documents() if row[0] not in toxic_ids
    )
    canonical_ids = {
        None,
        *brute_force.find_duplicate_clusters(outputs["toxicity"]).values(),
    }
    assert {doc_id for doc_id, _ in outputs["near_duplicates"]} == canonical_ids
    assert (
        to_multiset(outputs["near_duplicates"]) <= to_multiset(outputs["toxicity"])
        and 2**63 - 1 not in canonical_ids
    )
    deduplicated = brute_force.remove_duplicate_passages(outputs["near_duplicates"], 50)
    actual_words = (
        (doc_id, tuple(brute_force.tokenize_whitespace(text)))
        for doc_id, text in outputs["repeated_passages"]
    )
    assert to_multiset(actual_words) == to_multiset(
        (doc_id, words)
        for doc_id, n_words, words in deduplicated
        if words or not n_words
    )
    assert to_multiset(outputs["personal_data"]) == to_multiset(
        outputs["repeated_passages"]
    )

    tokenizer = load_tokenizer(queries.WORD_TOKENIZER_FILE)
    chunks = result(corpus_pipeline.run, "odd").to_pylist()
    expected = []
    for doc_id, text in outputs["personal_data"]:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        expected += [
            (doc_id, chunk.tobytes())
            for chunk in np.split(ids, range(4096, len(ids), 4096))
        ]
    assert to_multiset(
        (chunk["doc_id"], chunk["ids"]) for chunk in chunks
    ) == to_multiset(expected)


def test_pipeline_stage_outputs_on_sample_data(spark, sample, result, tmp_path):
    outputs = collect_stage_outputs(spark, sample.folder, tmp_path)
    labels = read(sample.folder, "labels", "doc_id", "toxic")
    non_toxic_docs = dict(outputs["toxicity"])
    assert (
        np.mean([doc_id in non_toxic_docs for doc_id, toxic in labels if toxic == 1])
        < 0.15
    )
    assert (
        np.mean([doc_id in non_toxic_docs for doc_id, toxic in labels if toxic == 0])
        > 0.99
    )
    canonical_ids = set(
        brute_force.find_duplicate_clusters(outputs["toxicity"]).values()
    )
    assert dict(outputs["near_duplicates"]) == {
        doc_id: non_toxic_docs[doc_id] for doc_id in canonical_ids
    }
    deduplicated = brute_force.remove_duplicate_passages(outputs["near_duplicates"], 50)
    expected_words = {
        doc_id: words for doc_id, n_words, words in deduplicated if words or not n_words
    }
    assert {
        doc_id: tuple(brute_force.tokenize_whitespace(text))
        for doc_id, text in outputs["repeated_passages"]
    } == expected_words
    redacted_ids = {
        doc_id
        for doc_id, _ in set(outputs["repeated_passages"])
        ^ set(outputs["personal_data"])
    }
    assert redacted_ids == {
        doc_id
        for doc_id, text in outputs["repeated_passages"]
        if contains_sensitive_data(text)
    }
    assert not any(
        contains_sensitive_data(text) for _, text in outputs["personal_data"]
    )

    chunks = result(corpus_pipeline.run).to_pylist()
    assert {chunk["doc_id"] for chunk in chunks} == expected_words.keys()
    assert all(zlib.crc32(chunk["ids"]) == chunk["ids_crc32"] for chunk in chunks)
    brute_force.assert_packed(chunks, 4096)
