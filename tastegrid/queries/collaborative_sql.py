"""DuckDB SQL for :mod:`tastegrid.queries.collaborative`."""

from tastegrid.queries.files_sql import PARSED_RATINGS
from tastegrid.queries.inputs_sql import (
    CUTOFF,
    IS_TARGET_ITEM,
    IS_TARGET_USER,
    IS_VALID_RATING,
    POPULARITY,
    UTILITY,
    utility_matrix_sql,
)


def _neighbors_sql(
    entity: str, join_key: str, target_filter: str, candidate_filter: str
) -> str:
    """Build the CTEs ``<entity>_pairs`` (all target-candidate pairs) and ``<entity>_neighbors`` (top ten per target)."""
    id_col = f"{entity}_id"
    return f"""
    {entity}_norms AS (
        SELECT {id_col}, sqrt(sum(centered * centered)) AS norm, min(first_seq) AS first_seq
        FROM utility GROUP BY {id_col}),
    {entity}_dots AS (
        SELECT a.{id_col} AS id, b.{id_col} AS other, count(*) AS n_common, sum(a.centered * b.centered) AS dot
        FROM (FROM utility WHERE {target_filter}) a JOIN (FROM utility WHERE {candidate_filter}) b USING ({join_key})
        GROUP BY ALL),
    {entity}_pairs AS (
        SELECT a.{id_col}, b.{id_col} AS neighbor_id, b.first_seq, n_common,
               coalesce(dot / nullif(a.norm * b.norm, 0), 0) AS similarity
        FROM (FROM {entity}_norms WHERE {target_filter}) a
        JOIN (FROM {entity}_norms WHERE {candidate_filter}) b ON a.{id_col} != b.{id_col}
        LEFT JOIN {entity}_dots ON id = a.{id_col} AND other = b.{id_col}),
    {entity}_neighbors AS (
        SELECT {id_col}, neighbor_id, similarity,
               row_number() OVER (PARTITION BY {id_col} ORDER BY round(similarity, 9) DESC, first_seq)::INT AS rank
        FROM {entity}_pairs QUALIFY rank <= 10)"""


def _user_scores_sql(target_filter: str = "true") -> str:
    return f"""{_neighbors_sql("user", "item_id", target_filter, "true")},
    user_scores AS (
        SELECT n.user_id, item_id, avg(rating) AS score, count(*)::INT AS n_ratings
        FROM user_neighbors n JOIN utility u ON u.user_id = neighbor_id WHERE {IS_TARGET_ITEM} GROUP BY ALL)"""


def _top_items_sql(scores_table: str) -> str:
    return f"""
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INT AS rank
    FROM {scores_table} QUALIFY rank <= 5"""


_ITEM_SCORES = f"""{_neighbors_sql("item", "user_id", IS_TARGET_ITEM, "item_id > 1000")},
    item_scores AS (
        SELECT user_id, n.item_id, avg(rating) AS score, count(*)::INT AS n_ratings
        FROM item_neighbors n JOIN utility u ON u.item_id = neighbor_id GROUP BY ALL)"""

_PRE_CUTOFF_UTILITY = utility_matrix_sql(f"(FROM rating_log WHERE rated_at < {CUTOFF})")

CF_RECOMMEND_JOB = f"""WITH {PARSED_RATINGS}, {utility_matrix_sql("(SELECT *, line_no AS seq FROM parsed)")},
    {_user_scores_sql("user_id = 600")}, {_ITEM_SCORES}
    SELECT 'user' AS method, rank, item_id, score FROM ({_top_items_sql("user_scores")})
    UNION ALL SELECT 'item', rank, item_id, score FROM ({_top_items_sql("item_scores")}) WHERE user_id = 600"""

RECOMMEND_USER_BASED = (
    f"WITH {UTILITY}, {_user_scores_sql()} {_top_items_sql('user_scores')}"
)

RECOMMEND_ITEM_BASED = f"WITH {UTILITY}, {_ITEM_SCORES} {_top_items_sql('item_scores')}"

RECOMMENDATION_REFRESH = f"""WITH
    old_lists AS (WITH {_PRE_CUTOFF_UTILITY}, {_ITEM_SCORES} {_top_items_sql("item_scores")}),
    new_lists AS ({RECOMMEND_ITEM_BASED})
    SELECT user_id, rank,
           CASE WHEN a.item_id IS NULL THEN 'insert' WHEN b.item_id IS NULL THEN 'delete'
                ELSE 'update' END AS change,
           a.item_id AS old_item_id, a.score AS old_score, b.item_id AS new_item_id, b.score AS new_score
    FROM old_lists a FULL JOIN new_lists b USING (user_id, rank)
    WHERE a.item_id IS DISTINCT FROM b.item_id OR a.score != b.score"""

RECOMMEND_WITH_FALLBACK = f"""WITH {UTILITY}, {_user_scores_sql(IS_TARGET_USER)}, {POPULARITY},
    offers AS (
        SELECT DISTINCT user_id, item_id, n_users FROM target_users, counts
        WHERE user_id IS NOT NULL AND {IS_TARGET_ITEM})
    SELECT user_id, item_id, if(score IS NULL, 'popularity', 'neighbors') AS source,
           row_number() OVER (
               PARTITION BY user_id ORDER BY score IS NULL, coalesce(score, n_users) DESC, item_id)::INT AS rank
    FROM offers LEFT JOIN user_scores USING (user_id, item_id) QUALIFY rank <= 5"""

ITEM_COSINE_PAIRS = f"""WITH {UTILITY}, {_ITEM_SCORES}
    SELECT item_id, neighbor_id AS other_id, n_common, similarity FROM item_pairs WHERE n_common > 0"""

USER_NEIGHBORS = (
    f"WITH {UTILITY}, {_user_scores_sql(IS_TARGET_USER)} SELECT * FROM user_neighbors"
)

ALL_USER_NEIGHBORS = (
    f"WITH {UTILITY}, {_user_scores_sql()} SELECT * FROM user_neighbors"
)

USER_BASED_SCORES = (
    f"WITH {UTILITY}, {_user_scores_sql(IS_TARGET_USER)} SELECT * FROM user_scores"
)

ITEM_NEIGHBORS = f"WITH {UTILITY}, {_ITEM_SCORES} SELECT * FROM item_neighbors"

ITEM_BASED_SCORES = f"WITH {UTILITY}, {_ITEM_SCORES} SELECT * FROM item_scores"

SIMILAR_ITEMS = f"WITH {UTILITY}, {_neighbors_sql('item', 'user_id', 'true', 'true')} SELECT * FROM item_neighbors"

CF_HOLDOUT_ERROR = f"""WITH {_PRE_CUTOFF_UTILITY}, {_user_scores_sql(IS_TARGET_USER)}, {_ITEM_SCORES},
    tests AS (
        SELECT user_id, item_id, arg_max(rating, seq) AS actual FROM rating_log
        WHERE rated_at >= {CUTOFF} AND {IS_VALID_RATING} AND {IS_TARGET_USER} AND {IS_TARGET_ITEM} GROUP BY ALL)
    SELECT 'user' AS method, count(*) AS n_test, count(score) AS n_scored, sqrt(avg((score - actual) ^ 2)) AS rmse
    FROM tests LEFT JOIN user_scores USING (user_id, item_id)
    UNION ALL SELECT 'item', count(*), count(score), sqrt(avg((score - actual) ^ 2))
    FROM tests LEFT JOIN item_scores USING (user_id, item_id)"""
