"""DuckDB SQL for :mod:`tastegrid.queries.clustering`."""

from tastegrid.queries.dense_sql import CENTER_COLUMNS
from tastegrid.queries.files_sql import PARSED_POINTS
from tastegrid.queries.inputs_sql import POINTS, POSITIVES, is_valid_vector_sql


def _centers_sql(k: int) -> str:
    """Build the ``centers`` CTE by farthest-first traversal of ``points``, unrolled to one step per centre."""
    step_ctes = "".join(
        f"""
    center{n} AS MATERIALIZED (SELECT {n} AS cluster_id, * FROM gaps{n} ORDER BY gap DESC, id LIMIT 1),
    gaps{n + 1} AS MATERIALIZED (
        SELECT p.id, p.vec, least(p.gap, list_distance(p.vec, c.vec)) AS gap FROM gaps{n} p, center{n} c),"""
        for n in range(k)
    )
    centers_union = " UNION ALL ".join(f"FROM center{n}" for n in range(k))
    return f"""gaps0 AS MATERIALIZED (SELECT *, NULL::DOUBLE AS gap FROM points), {step_ctes}
    centers AS MATERIALIZED (FROM ({centers_union}) WHERE cluster_id < (SELECT count(*) FROM points))"""


def _assignments_sql(centers: str) -> str:
    return f"""(
        SELECT p.id, p.vec, cluster_id, list_distance(p.vec, c.vec) AS distance FROM gaps0 p, {centers} c
        QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY distance, cluster_id) = 1)"""


def _cluster_stats_sql(centers: str) -> str:
    return f"""(
        WITH members AS MATERIALIZED {_assignments_sql(centers)},
        sizes AS (SELECT cluster_id, count(*) AS n, max(distance) AS r FROM members GROUP BY cluster_id),
        spans AS (
            SELECT cluster_id, max(list_distance(a.vec, b.vec)) AS d
            FROM members a JOIN members b USING (cluster_id) WHERE a.id < b.id GROUP BY cluster_id)
        SELECT c.*, coalesce(n, 0) AS n_points, coalesce(r, 0) AS radius, coalesce(d, 0) AS diameter
        FROM {centers} c LEFT JOIN sizes USING (cluster_id) LEFT JOIN spans USING (cluster_id))"""


def _kmeans_step_sql(step: int) -> str:
    mean_exprs = ", ".join(f"avg(vec[{dim}])" for dim in range(1, 17))
    return f"""
    moved{step + 1} AS MATERIALIZED (
        SELECT cluster_id, coalesce(mean, vec) AS vec FROM moved{step}
        LEFT JOIN (SELECT cluster_id, [{mean_exprs}] AS mean FROM {_assignments_sql(f"moved{step}")} GROUP BY cluster_id)
        USING (cluster_id))"""


_CENTERS = f"{POINTS}, {_centers_sql(8)}"

_REPORT_COLUMNS = (
    "n_points, diameter, 8 AS requested_k, avg(diameter) OVER () AS average_diameter"
)

_SEGMENTS = f"""points AS (SELECT user_id AS id, vec FROM user_factors WHERE {is_valid_vector_sql(40)}), {_centers_sql(8)},
    segments AS (
        SELECT m.id AS user_id, cluster_id AS segment, c.id AS center_user_id, distance
        FROM {_assignments_sql("centers")} m JOIN centers c USING (cluster_id))"""

CLUSTER_DIAMETER_JOB = f"""WITH {PARSED_POINTS},
    points AS MATERIALIZED (SELECT line_no AS id, vec FROM parsed WHERE status = 'ok'), {_centers_sql(8)}
    SELECT cluster_id, id AS line_no, {_REPORT_COLUMNS} FROM {_cluster_stats_sql("centers")}"""

CLUSTER_REPORT = f"WITH {_CENTERS} SELECT cluster_id, id AS point_id, vec, {_REPORT_COLUMNS} FROM {_cluster_stats_sql('centers')}"

EUCLIDEAN_DISTANCE = f"SELECT point_id, sqrt(sum(value ^ 2)) AS distance FROM ({CENTER_COLUMNS}) GROUP BY point_id"

FARTHEST_FIRST_CENTERS = (
    f"WITH {_CENTERS} SELECT cluster_id, id AS point_id, gap FROM centers"
)

ASSIGN_CLUSTERS = f"WITH {_CENTERS} SELECT id AS point_id, cluster_id, distance FROM {_assignments_sql('centers')}"

CLUSTER_SIZES = f"""WITH {_CENTERS}
    SELECT cluster_id, count(distance) AS n_points
    FROM centers LEFT JOIN {_assignments_sql("centers")} USING (cluster_id) GROUP BY cluster_id"""

CLUSTER_DIAMETERS = f"WITH {_CENTERS} SELECT cluster_id, n_points, radius, diameter FROM {_cluster_stats_sql('centers')}"

AVERAGE_DIAMETER = f"""WITH {_CENTERS}
    SELECT count(*)::INT AS n_centers, coalesce(avg(diameter), 0) AS average_diameter FROM {_cluster_stats_sql("centers")}"""

DIAMETER_BY_K = f"WITH {POINTS}, {_centers_sql(32)} " + " UNION ALL ".join(
    f"""SELECT {k} AS k, count(*)::INT AS n_centers, avg(diameter) AS average_diameter, max(radius) AS radius
        FROM {_cluster_stats_sql(f"(FROM centers WHERE cluster_id < {k})")} HAVING count(*) > 0"""
    for k in (1, 2, 4, 8, 16, 32)
)

KMEANS_REFINE = f"""WITH {_CENTERS}, moved0 AS (FROM centers), {",".join(map(_kmeans_step_sql, range(10)))},
    totals AS (
        SELECT cluster_id, count(*) AS n, sum(distance ^ 2) AS squares FROM {_assignments_sql("moved10")} GROUP BY cluster_id)
    SELECT cluster_id, dim::INT AS dim, vec[dim + 1] AS coordinate,
           coalesce(n, 0) AS n_points, coalesce(squares, 0) AS sse
    FROM moved10 LEFT JOIN totals USING (cluster_id), range(16) dims(dim)"""

USER_SEGMENTS = f"WITH {_SEGMENTS} SELECT * FROM segments"

SEGMENT_TOP_ITEMS = f"""WITH {_SEGMENTS}, {POSITIVES},
    sizes AS (SELECT segment, count(*) AS members FROM segments GROUP BY segment),
    reach AS (SELECT segment, item_id, count(*) AS n_users FROM segments JOIN positives USING (user_id) GROUP BY ALL)
    SELECT segment, row_number() OVER (PARTITION BY segment ORDER BY n_users DESC, item_id)::INT AS rank,
           item_id, n_users, n_users / members AS share
    FROM reach JOIN sizes USING (segment) QUALIFY rank <= 5"""

LABEL_DIAMETER_JOB = f"""
    WITH labelled AS (SELECT label, embedding::DOUBLE[] AS vec FROM embeddings WHERE label IS NOT NULL),
    points AS MATERIALIZED (FROM labelled WHERE {is_valid_vector_sql(64)}),
    sizes AS (SELECT label, count(*) FILTER ({is_valid_vector_sql(64)}) AS n_points FROM labelled GROUP BY label),
    spans AS (SELECT label, max(list_distance(a.vec, b.vec)) AS d FROM points a JOIN points b USING (label) GROUP BY 1)
    SELECT label, n_points, coalesce(d, 0) AS diameter, avg(coalesce(d, 0)) OVER () AS average_diameter
    FROM sizes LEFT JOIN spans USING (label)"""
