"""DuckDB SQL for :mod:`tastegrid.queries.ratings`."""

from tastegrid.queries.inputs_sql import IS_VALID_RATING, POPULARITY, POSITIVES, UTILITY

VALID_RATINGS = (
    f"SELECT seq, user_id, item_id, rating FROM rating_log WHERE {IS_VALID_RATING}"
)

LATEST_RATINGS = f"WITH {UTILITY} SELECT * FROM ratings"

RATINGS_UPSERT = LATEST_RATINGS

USER_MEANS = f"""WITH {UTILITY}
    SELECT user_id, count(*) AS n_items, avg(rating) AS user_mean FROM ratings GROUP BY user_id"""

UTILITY_MATRIX = (
    f"WITH {UTILITY} SELECT user_id, item_id, rating, user_mean, centered FROM utility"
)

DENSE_RATING_ROWS = f"""WITH {UTILITY},
    slots AS (
        SELECT user_id, unnest(range(1, 1001)) AS item_id
        FROM (SELECT DISTINCT user_id FROM target_users WHERE user_id IS NOT NULL))
    SELECT user_id, count(rating)::INT AS n_rated, list(coalesce(rating, 0) ORDER BY item_id) AS vec
    FROM slots LEFT JOIN ratings USING (user_id, item_id) GROUP BY user_id"""

IMPLICIT_POSITIVES = f"""WITH {POSITIVES}
    SELECT user_id, count(*) AS n_items, list(item_id ORDER BY item_id) AS item_ids
    FROM positives GROUP BY user_id"""

ITEM_CATALOG = f"""WITH {POPULARITY}
    SELECT item_id, row_number() OVER (ORDER BY item_id) - 1 AS item_idx FROM counts"""

INTERACTION_STATS = f"""WITH {POSITIVES},
    degrees AS (
        SELECT *, count(*) OVER (PARTITION BY user_id) AS of_user, count(*) OVER (PARTITION BY item_id) AS of_item
        FROM positives)
    SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items, count(*) AS n_positives,
           n_positives / nullif(n_users * n_items, 0) AS density,
           coalesce(max(of_user), 0) AS max_user_items, coalesce(max(of_item), 0) AS max_item_users
    FROM degrees"""

ITEM_USER_COUNTS = f"WITH {POPULARITY} SELECT item_id, n_users FROM counts"

POPULARITY_SCORES = f"WITH {POPULARITY} SELECT * FROM popularity"

POPULAR_UNSEEN_ITEMS = f"""WITH {POPULARITY},
    offers AS (SELECT * FROM (SELECT DISTINCT user_id FROM positives), popularity)
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY n_users DESC, item_id)::INT AS rank,
           item_id, score
    FROM offers ANTI JOIN positives USING (user_id, item_id) QUALIFY rank <= 5"""
