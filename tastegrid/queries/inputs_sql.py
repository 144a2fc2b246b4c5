"""DuckDB SQL for the inputs that several queries share, as common table expressions.

The ``*_sql`` modules state by brute force what the queries return, and the tests compare the two.
"""

CUTOFF = "TIMESTAMP '2024-10-01'"
IDS_NOT_NULL = "user_id IS NOT NULL AND item_id IS NOT NULL"
IS_VALID_RATING = f"{IDS_NOT_NULL} AND isfinite(rating) AND rating > 0"
IS_TARGET_USER = "user_id IN (SELECT user_id FROM target_users)"
IS_TARGET_ITEM = "item_id BETWEEN 1 AND 1000"


def is_valid_vector_sql(dim: int) -> str:
    return f"len(vec) = {dim} AND len([x FOR x IN vec IF isfinite(x)]) = {dim}"


def utility_matrix_sql(log: str) -> str:
    return f"""
    ratings AS (
        SELECT user_id, item_id, arg_max(rating, seq) AS rating, min(seq) AS first_seq, max(seq) AS last_seq
        FROM {log} WHERE {IS_VALID_RATING} GROUP BY ALL),
    utility AS (
        SELECT *, avg(rating) OVER (PARTITION BY user_id) AS user_mean, rating - user_mean AS centered
        FROM ratings)"""


UTILITY = utility_matrix_sql("rating_log")

POSITIVES = f"positives AS (SELECT DISTINCT user_id, item_id FROM rating_log WHERE {IDS_NOT_NULL})"

POPULARITY = f"""{POSITIVES},
    counts AS (SELECT item_id, count(*) AS n_users, ln(1 + count(*)) AS v FROM positives GROUP BY item_id),
    popularity AS (
        SELECT item_id, n_users,
               coalesce((v - min(v) OVER ()) / nullif(max(v) OVER () - min(v) OVER (), 0), 0.5) AS score
        FROM counts)"""

MODEL = f"""
    users AS MATERIALIZED (SELECT * FROM user_factors WHERE {is_valid_vector_sql(40)}),
    items AS MATERIALIZED (SELECT * FROM item_factors WHERE {is_valid_vector_sql(40)} AND isfinite(bias))"""

POINTS = f"points AS MATERIALIZED (SELECT point_id AS id, vec FROM point_vectors WHERE {is_valid_vector_sql(16)})"

POINT_CELLS = f"""{POINTS},
    cells AS (SELECT id AS point_id, dim::INT AS dim, vec[dim + 1] AS value FROM points, range(16) dims(dim))"""
