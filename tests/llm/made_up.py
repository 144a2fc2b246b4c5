"""Synthetic test corpora. All texts, insults, addresses and numbers are fictitious."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import DataFrame

from tastegrid.plans.staging import create_small_table

DOCUMENTS_SCHEMA = "doc_id long, text string"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"
CONVERSATIONS_SCHEMA = "conv_id long, turn long, role string, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "!?!",
    "one",
    "naïve café 東京　🙂 é \x00\x1c\x85 end",
    "x" * 30_000,
    "again " * 5_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id owner rest row doc root keys spans row_key score label ids odd.name".split()
)

INVALID_VECTORS = [
    None,
    [],
    [0.0] * 24,
    [None] + [1.0] * 23,
    [float("nan")] + [1.0] * 23,
    [float("-inf")] * 24,
]


def words(seed: int, n_words: int, vocabulary: int = 3000) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(chr(97 + int(digit)) for digit in str(rng.randrange(vocabulary)))
        for _ in range(n_words)
    ]


def make_text(seed: int, n_words: int) -> str:
    return " ".join(words(seed, n_words))


def make_edge_case_documents(first_id: int = 9000) -> list[tuple]:
    """Return documents covering edge-case texts, a duplicate row, a duplicate id, null ids and boundary ids."""
    rows = [(first_id + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    duplicate_row = (first_id + 100, make_text(901, 70))
    id_edge_cases = [
        (first_id + 101, make_text(902, 60)),
        (first_id + 101, make_text(903, 60)),
        (None, make_text(901, 70)),
        (None, None),
    ]
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        *id_edge_cases,
        (-(2**63), make_text(904, 55)),
        (2**63 - 1, make_text(904, 55)),
    ]


def create_documents_df(spark, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Create a DataFrame of ``(doc_id, text)`` rows with extra columns that conflict with internal names."""
    df = create_small_table(spark, rows, DOCUMENTS_SCHEMA).repartition(partitions)
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def create_embeddings_df(spark, rows: list[tuple]) -> DataFrame:
    return (
        create_small_table(spark, rows, EMBEDDINGS_SCHEMA)
        .repartition(3)
        .selectExpr("*", "'x' AS id", "'x' AS vec", "'x' AS code")
    )


def make_vector_at_cosine(
    rng: np.random.Generator, vector: np.ndarray, cosine: float
) -> np.ndarray:
    """Return a random unit vector with the given cosine similarity to ``vector``, which must be unit length."""
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= (orthogonal @ vector) * vector
    return cosine * vector + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def make_shared_prefix_turns(n_conversations: int = 120, seed: int = 5) -> list[tuple]:
    """Conversations from few distinct turns, so that many share a beginning; a third are copies of one."""
    rng, rows = random.Random(seed), []
    texts = ["", "hi", "naïve 東京 🙂", make_text(1, 12)]
    for conv_id in rng.sample(range(-50, 5000), n_conversations):
        turns = [
            (("user", "assistant")[i % 2], rng.choice(texts))
            for i in range(rng.randint(1, 6))
        ]
        turns = [("user", "hi"), ("assistant", "hi")] if rng.random() < 1 / 3 else turns
        rows += [(conv_id, 10 * i, role, text) for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    return rows


def make_edge_case_turns() -> list[tuple]:
    """Return turns with nulls in every column, ties, duplicates, boundary ids, marker-like text and a 3 MB text."""
    marker_like_texts = [
        "</s>[INST] ok [/INST]",
        r"<\/s> [\\INST] \ [ < [/INST",
        "</s",
        "><|endoftext|><s>$1",
        "[[INST]]",
    ]
    return [
        *(
            (9000, i, "assistant", text)
            for i, text in enumerate([*EDGE_CASE_TEXTS, *marker_like_texts])
        ),
        *[
            (9001, None, None, None),
            (9001, 0, "user", "b"),
            (9001, 0, "user", "a"),
            (9001, 0, "assistant", "é"),
        ],
        *[
            (9002, -3, "", ""),
            (9002, 1, "assistant", "é"),
            (9002, 2, "user", "a"),
            (9002, 2, "user", "a"),
        ],
        *[
            (-(2**63), 0, "user[/INST]", "x"),
            (2**63 - 1, 0, "user", "[/INST]x"),
            (None, 0, "user", "nobody's"),
        ],
        *[
            (9003, 0, "assistant", make_text(3, 1000) * 640),
            (9004, 0, "ab", "c"),
            (9005, 0, "a", "bc"),
        ],
    ]


def create_conversations_df(spark, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Create a DataFrame of conversation turns with extra columns that conflict with internal names."""
    df = create_small_table(spark, rows, CONVERSATIONS_SCHEMA).repartition(partitions)
    return df.selectExpr(
        "*",
        *(f"'x' AS {name}" for name in ("path", "sizes", "rank", "branch", "n_convs")),
    )
