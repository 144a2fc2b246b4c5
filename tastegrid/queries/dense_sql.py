"""DuckDB SQL for :mod:`tastegrid.queries.dense`."""

from tastegrid.queries.inputs_sql import POINT_CELLS, is_valid_vector_sql

_ROWS = (
    f"matrix AS MATERIALIZED (SELECT * FROM matrix_rows WHERE {is_valid_vector_sql(8)})"
)

MATRIX_ENTRIES = f"WITH {POINT_CELLS} SELECT * FROM cells WHERE value != 0"

GRAM_MATRIX = f"""WITH {POINT_CELLS}
    SELECT a.dim AS i, b.dim AS j, sum(a.value * b.value) AS value
    FROM cells a JOIN cells b USING (point_id) GROUP BY ALL"""

CENTER_COLUMNS = f"""WITH {POINT_CELLS}
    SELECT point_id, dim, value - avg(value) OVER (PARTITION BY dim) AS value FROM cells"""

ROW_GRAM_MATRIX = f"""WITH {_ROWS}
    SELECT a.row_id AS row_a, b.row_id AS row_b, list_dot_product(a.vec, b.vec) AS value
    FROM matrix a JOIN matrix b ON a.row_id <= b.row_id"""

PAIRWISE_DISTANCES = f"""WITH {_ROWS}
    SELECT a.row_id AS row_a, b.row_id AS row_b, list_distance(a.vec, b.vec) AS distance
    FROM matrix a JOIN matrix b ON a.row_id < b.row_id"""

DISTANCE_CORRELATION = f"""WITH {_ROWS},
    reduced AS (SELECT dim, vec, vec[1:dim] || vec[dim + 2:8] AS rest FROM matrix, range(8) dims(dim)),
    pairs AS (
        SELECT dim, list_distance(a.vec, b.vec) AS x, list_distance(a.rest, b.rest) AS y
        FROM reduced a JOIN reduced b USING (dim))
    SELECT dim::INT AS dropped_dim, count(*) AS n_pairs,
           coalesce(covar_pop(x, y) / nullif(stddev_pop(x) * stddev_pop(y), 0), 0) AS correlation
    FROM pairs GROUP BY dim"""
