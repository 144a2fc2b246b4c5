"""DuckDB SQL for :mod:`tastegrid.queries.ranking`."""

from tastegrid.queries.inputs_sql import (
    CUTOFF,
    IDS_NOT_NULL,
    IS_TARGET_USER,
    MODEL,
    POPULARITY,
    POSITIVES,
)

_SCORED_TRIPLETS = f"""{MODEL},
    used AS (
        SELECT t.*, u.vec AS p, i.vec AS qi, j.vec AS qj, i.bias AS bi, j.bias AS bj,
               (bi + list_dot_product(p, qi)) - (bj + list_dot_product(p, qj)) AS margin,
               (1 + tanh(margin / 2)) / 2 AS probability, 1 - probability AS weight
        FROM preference_triplets t JOIN users u USING (user_id)
        JOIN items i ON i.item_id = pos_item JOIN items j ON j.item_id = neg_item)"""

_TARGET_USER_SCORES = f"""{MODEL},
    served AS (FROM users WHERE {IS_TARGET_USER}),
    scores AS (SELECT user_id, item_id, bias + list_dot_product(u.vec, i.vec) AS score FROM served u, items i)"""

BPR_MARGINS = (
    f"WITH {_SCORED_TRIPLETS} SELECT triplet_id, margin, probability, weight FROM used"
)

BPR_LOSS = f"""WITH {_SCORED_TRIPLETS}
    SELECT count(*) AS n_used, (SELECT count(*) FROM preference_triplets) - count(*) AS n_skipped,
           avg(-ln(probability + 1e-10) + 0.01 * list_sum([x * x FOR x IN (p || qi || qj || [bi, bj])])) AS avg_loss
    FROM used"""

BPR_STEP = f"""WITH {_SCORED_TRIPLETS},
    dims AS (SELECT d FROM range(1, 41) numbers(d)),
    terms(side, id, d, value) AS (
        SELECT 'user', user_id, d, vec[d] FROM users, dims
        UNION ALL SELECT 'item', item_id, d, vec[d] FROM items, dims
        UNION ALL SELECT 'item', item_id, 41, bias FROM items
        UNION ALL SELECT 'user', user_id, d, 0.01 * (weight * (qi[d] - qj[d]) - 0.01 * p[d]) FROM used, dims
        UNION ALL SELECT 'item', pos_item, d, 0.01 * (weight * p[d] - 0.01 * qi[d]) FROM used, dims
        UNION ALL SELECT 'item', neg_item, d, 0.01 * (-weight * p[d] - 0.01 * qj[d]) FROM used, dims
        UNION ALL SELECT 'item', pos_item, 41, 0.01 * (weight - 0.01 * bi) FROM used
        UNION ALL SELECT 'item', neg_item, 41, 0.01 * (-weight - 0.01 * bj) FROM used)
    SELECT side, id, (d - 1)::INT AS dim, sum(value) AS value FROM terms GROUP BY ALL"""

SCORE_PAIRS = f"""WITH {MODEL}, {POPULARITY}
    SELECT r.*,
           CASE WHEN u.vec IS NOT NULL AND i.vec IS NOT NULL THEN 'model'
                WHEN p.score IS NOT NULL THEN 'popularity' ELSE 'default' END AS source,
           coalesce(bias + list_dot_product(u.vec, i.vec), p.score, 0) AS score
    FROM score_requests r LEFT JOIN users u ON u.user_id = r.user_id
    LEFT JOIN items i ON i.item_id = r.item_id LEFT JOIN popularity p ON p.item_id = r.item_id"""

MODEL_TOP_ITEMS = f"""WITH {_TARGET_USER_SCORES}, {POSITIVES}
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id)::INT AS rank
    FROM scores ANTI JOIN positives USING (user_id, item_id) QUALIFY rank <= 5"""

MODEL_USER_AUC = f"""WITH {_TARGET_USER_SCORES}, {POSITIVES},
    levels AS (
        SELECT s.user_id, round(score, 9) AS level, count(p.item_id) AS own, count(*) - own AS other
        FROM scores s LEFT JOIN positives p ON p.user_id = s.user_id AND p.item_id = s.item_id GROUP BY 1, 2),
    wins AS (SELECT *, sum(other) OVER (PARTITION BY user_id ORDER BY level) - other / 2 AS beaten FROM levels)
    SELECT user_id, coalesce(sum(own), 0)::BIGINT AS n_pos, coalesce(sum(other), 0)::BIGINT AS n_neg,
           sum(own * beaten) / nullif(n_pos * n_neg, 0) AS auc
    FROM served LEFT JOIN wins USING (user_id) GROUP BY user_id"""

RANKING_HIT_RATE = f"""WITH {_TARGET_USER_SCORES},
    past AS (SELECT DISTINCT user_id, item_id FROM rating_log WHERE {IDS_NOT_NULL} AND rated_at < {CUTOFF}),
    later AS (SELECT user_id, item_id FROM rating_log WHERE {IDS_NOT_NULL} AND rated_at >= {CUTOFF} EXCEPT FROM past),
    tested AS (SELECT user_id, count(*) AS n_later FROM later SEMI JOIN served USING (user_id) GROUP BY user_id),
    reach AS (SELECT item_id, count(*) AS n_past FROM past GROUP BY item_id),
    methods(method) AS (VALUES ('model'), ('popularity')),
    offers AS (
        SELECT method, user_id, item_id, if(method = 'model', round(score, 9), coalesce(n_past, 0)) AS merit
        FROM (FROM scores ANTI JOIN past USING (user_id, item_id) LEFT JOIN reach USING (item_id)), methods
        QUALIFY row_number() OVER (PARTITION BY method, user_id ORDER BY merit DESC, item_id) <= 5),
    hits AS (SELECT method, user_id, count(*) AS n FROM offers JOIN later USING (user_id, item_id) GROUP BY ALL),
    outcomes AS (
        SELECT method, n_later, coalesce(n, 0) AS n FROM (FROM tested, methods) LEFT JOIN hits USING (method, user_id))
    SELECT method, count(n) AS n_users, coalesce(sum(n), 0)::BIGINT AS n_hits,
           avg((n > 0)::INT) AS hit_rate, avg(n / n_later) AS recall
    FROM methods LEFT JOIN outcomes USING (method) GROUP BY method"""
