"""DuckDB SQL for :mod:`tastegrid.queries.sparse`."""

SYMMETRIC_ENTRIES = """
    usable AS (FROM matrix_cells WHERE i IS NOT NULL AND j IS NOT NULL AND isfinite(weight)),
    entries AS (SELECT i, j, weight FROM usable UNION ALL SELECT j, i, weight FROM usable WHERE i != j)"""

RAYLEIGH_QUOTIENT = f"""WITH {SYMMETRIC_ENTRIES},
    trials(trial) AS (VALUES ('ones'), ('row_sums')),
    vectors AS (SELECT trial, i AS idx, if(trial = 'ones', 1, sum(weight)) AS v FROM entries, trials GROUP BY 1, 2),
    images AS (SELECT trial, i AS idx, sum(weight * v) AS w FROM entries JOIN vectors ON j = idx GROUP BY 1, 2),
    paired AS (FROM vectors JOIN images USING (trial, idx)),
    quotients AS (SELECT trial, sum(v * w) / nullif(sum(v * v), 0) AS q FROM paired GROUP BY trial)
    SELECT trial, coalesce(q, 0) AS quotient,
           coalesce(sqrt(sum((w - q * v) ^ 2) / nullif(sum(v * v), 0)), 0) AS residual
    FROM trials LEFT JOIN quotients USING (trial) LEFT JOIN paired USING (trial) GROUP BY trial, q"""

DEFLATE_BY_VECTOR = f"""WITH {SYMMETRIC_ENTRIES},
    sums AS (SELECT i AS idx, sum(weight) AS total FROM entries GROUP BY 1),
    unit AS (SELECT idx, coalesce(total / nullif(sqrt(sum(total * total) OVER ()), 0), 0) AS v FROM sums),
    cells AS (
        SELECT i, j, sum(weight) AS weight, any_value(a.v * b.v) AS outer_product
        FROM entries JOIN unit a ON a.idx = i JOIN unit b ON b.idx = j GROUP BY i, j),
    rayleigh AS (SELECT sum(weight * outer_product) AS quotient FROM cells)
    SELECT i, j, weight, weight - quotient * outer_product AS deflated, quotient FROM cells, rayleigh WHERE i <= j"""
