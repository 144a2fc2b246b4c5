"""Test data for the standard tables. All rows, including the malformed lines, are synthetic."""

from __future__ import annotations

from datetime import datetime, timedelta
from math import inf, nan

import numpy as np

LARGEST_ID = 2**63 - 1

RATING_LINES = [
    "\N{BYTE ORDER MARK}600,3,5,1",
    "user,item,rating,timestamp",
    "",
    " \t\r",
    ",,,",
    "600,1001,4.5,9\r",
    " 600 ,\t+1002 , 2. , 9 ",
    "\v007,2,.5e1\f",
    "600,1001,0,9",
    "7.0,2,3,9",
    "7,2,4.5f,9",
    "7,2,NaN,9",
    "7,2,1e999,9",
    "7,2,0x1p2,9",
    "7,2,-1,9,",
    '"7","2","3","9"',
    "7\t2\t3\t9",
    "7,2",
    "7,\N{ARABIC-INDIC DIGIT TWO},3,9",
    "7,2\N{NO-BREAK SPACE},3,9",
    "7,2,3\N{LINE SEPARATOR}",
    "7,3,1\r7,4,2",
    "7,\x01 2,3,9",
    f"{LARGEST_ID},-{LARGEST_ID + 1},3,9",
    f"{LARGEST_ID + 1},2,3,9",
]

REQUEST_LINES = [
    "user,item,ts",
    "",
    " 600 , 1001 , née ",
    "600,1001,",
    "600,1001,,",
    "+1,04,x\r",
    "99999,2,7",
    "1,99999,7",
]

POINT_LINES = [
    "",
    " \t",
    "# a comment",
    "1 2 3",
    "1 2 3 4 5 6 7 8 9",
    "1 2 3 4 5 6 7 nan",
    "1,2,3,4,5,6,7,8",
    "1 2 3 4 5 6 7 1e400",
    "\t+1. -.5 3e0 4E-1  5 6 7 8 \r",
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate small tables with ties, duplicates, gaps, nulls and hot keys covering a third of the rows."""
    rng = np.random.default_rng(seed)
    users = [1, 600, LARGEST_ID, -5, *range(10, 130)]
    items = [-1, 0, LARGEST_ID, *range(1, 40), *range(990, 1120)]

    def sample(values, hot_value=None):
        return (
            hot_value
            if hot_value is not None and rng.random() < 1 / 3
            else values[rng.integers(len(values))]
        )

    def make_vector_rows(ids, dim):
        edge_case_vectors = [
            None,
            [],
            [1.0] * (dim + 1),
            [nan] * dim,
            [None] + [0.0] * (dim - 1),
            [-inf] * dim,
            [0.0] * dim,
        ]
        duplicate_vector = [1.0] * dim
        vectors = [
            sample([(rng.integers(-3, 4, dim) * 0.25).tolist()], duplicate_vector)
            for _ in ids[len(edge_case_vectors) :]
        ]
        return list(zip(ids, vectors + edge_case_vectors))

    def add_line_numbers(lines):
        return [(3 * n - 10, line) for n, line in enumerate(lines)][::-1]

    ratings = [1.0, 2.0, 3.0, 3.0, 3.5, 4.0, 5.0] * 4 + [0.0, -1.0, None, nan, inf]
    timestamps = [
        None,
        datetime(2024, 10, 1),
        *(datetime(2023, 12, 20) + timedelta(hours=190 * n) for n in range(48)),
    ]
    rating_log = [
        (
            int(seq) - 200,
            sample([*users, None], 1),
            sample([*items, None], 2),
            sample(ratings),
            sample(timestamps),
        )
        for seq in rng.permutation(1200)
    ]
    requests = [
        (
            n,
            sample([*users, 777, None], 1),
            sample([*items, 777, None], 2),
            sample(["9", "", None]),
        )
        for n in range(150)
    ]
    points = [" ".join(map(str, rng.integers(0, 3, 8))) for _ in range(60)]
    return {
        "rating_log": rating_log,
        "rating_lines": add_line_numbers(
            RATING_LINES
            + [f"{user},{item},{rating},9" for _, user, item, rating, _ in rating_log]
        ),
        "score_requests": requests + requests[:10] + requests[:1] * 70,
        "request_lines": add_line_numbers(
            REQUEST_LINES + [f"{user},{item},9" for _, user, item, _ in requests]
        ),
        "target_users": [
            (user,) for user in [*users[:40], *users[-8:], 1, 1, None, 777]
        ],
        "preference_triplets": [
            (n, sample([*users, None], 1), sample(items, 2), sample([*items, None], 2))
            for n in range(200)
        ],
        "user_factors": make_vector_rows([888, *users], 40),
        "item_factors": [
            (*row, sample([0.0, 0.5, -0.25] * 5 + [None, nan]))
            for row in make_vector_rows([888, *items], 40)
        ],
        "point_vectors": make_vector_rows((rng.permutation(150) * 5 - 20).tolist(), 16),
        "point_lines": add_line_numbers(POINT_LINES + points + points[:1] * 30),
        "matrix_rows": make_vector_rows(list(range(60, 10, -1)), 8),
        "matrix_cells": [
            (
                sample([*range(-2, 60), None], 0),
                sample([*range(60), LARGEST_ID]),
                sample([-2.0, -1.0, 0.0, 1.0, nan, None]),
            )
            for _ in range(500)
        ],
        "embeddings": [
            (n, vec, sample([0, 1, None], 7) if vec else -1)
            for n, vec in make_vector_rows(range(40), 64)
        ],
    }


def make_single_row_tables() -> dict[str, list[tuple]]:
    """Return one valid row for each table."""
    return {
        "rating_log": [(1, 600, 2, 4.0, datetime(2024, 1, 1))],
        "rating_lines": [(1, "600,2,4,9")],
        "score_requests": [(1, 600, 2, "9")],
        "request_lines": [(1, "600,2,9")],
        "target_users": [(600,)],
        "preference_triplets": [(1, 600, 2, 2)],
        "user_factors": [(600, [0.5] * 40)],
        "item_factors": [(2, [0.25] * 40, 1.0)],
        "point_vectors": [(4, [0.0] * 16)],
        "point_lines": [(1, "1 2 3 4 5 6 7 8")],
        "matrix_rows": [(4, [1.0] * 8)],
        "matrix_cells": [(3, 3, 0.0)],
        "embeddings": [(4, [0.5] * 64, 3)],
    }
