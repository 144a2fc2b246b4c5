"""DuckDB SQL for the final state of :mod:`tastegrid.queries.streams`."""

from tastegrid.queries.clustering_sql import ASSIGN_CLUSTERS, FARTHEST_FIRST_CENTERS
from tastegrid.queries.files_sql import READ_RATINGS
from tastegrid.queries.inputs_sql import IDS_NOT_NULL, POINT_CELLS
from tastegrid.queries.ranking_sql import SCORE_PAIRS
from tastegrid.queries.ratings_sql import POPULARITY_SCORES, USER_MEANS

STREAM_RATING_INGEST = f"""
    SELECT user_id, item_id, arg_max(rating, line_no) AS rating, max(line_no) AS line_no
    FROM ({READ_RATINGS}) WHERE rating > 0 GROUP BY ALL"""

STREAM_USER_MEANS = USER_MEANS

STREAM_POPULARITY = POPULARITY_SCORES

STREAM_WEEKLY_TOP_ITEMS = f"""WITH weekly AS (
        SELECT date_trunc('week', rated_at)::DATE AS week, item_id, count(DISTINCT user_id) AS n_users
        FROM rating_log WHERE {IDS_NOT_NULL} AND rated_at IS NOT NULL GROUP BY ALL)
    SELECT *, row_number() OVER (PARTITION BY week ORDER BY n_users DESC, item_id)::INT AS rank
    FROM weekly QUALIFY rank <= 5"""

STREAM_SCORE_REQUESTS = f"SELECT DISTINCT * FROM ({SCORE_PAIRS})"

STREAM_CLUSTER_SIZES = f"""
    SELECT cluster_id, count(distance) AS n_points, avg(distance) AS mean_distance, max(distance) AS max_distance
    FROM ({FARTHEST_FIRST_CENTERS}) c LEFT JOIN ({ASSIGN_CLUSTERS}) m USING (cluster_id) GROUP BY cluster_id"""

STREAM_COVARIANCE = f"""WITH {POINT_CELLS}
    SELECT a.dim AS i, b.dim AS j, count(*) AS n_points, avg(a.value) AS mean_i, avg(b.value) AS mean_j,
           covar_pop(a.value, b.value) AS covariance
    FROM cells a JOIN cells b USING (point_id) WHERE a.dim <= b.dim GROUP BY ALL"""
