"""Reference DuckDB SQL for the corpus queries that have a single exact result."""

REPEATED_PASSAGES = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS line, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT line, doc_id, place, md5(array_to_string(words[place : place + 49], ' ')) AS content
    FROM (SELECT *, unnest(range(1, len(words) - 48)) AS place FROM docs)
), repeats AS (
    SELECT line, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content)
), kept AS (
    SELECT line, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT line, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
    ANTI JOIN (SELECT DISTINCT line, unnest(range(place, place + 50)) AS place FROM repeats) USING (line, place)
    GROUP BY line
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (line)
"""

EMBEDDING_DUPLICATES = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vec
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id != b.vec_id
    WHERE CASE WHEN len(a.vec) = len(b.vec) THEN list_cosine_similarity(a.vec, b.vec) END >= 0.98
), reachable AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT reachable.vec_id, links.other FROM reachable JOIN links ON links.vec_id = reachable.other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reachable.vec_id) AS n_links,
       min(other) AS component_id, vec_id IS NOT DISTINCT FROM min(other) AS kept
FROM reachable
GROUP BY vec_id
"""
