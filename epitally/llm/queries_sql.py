"""Brute-force DuckDB implementations of the corpus queries that can be expressed in SQL."""

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_WORDS_SQL = rf"""regexp_extract_all(
    translate(coalesce(text, ''), '{_UPPER}', '{_LOWER}'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

LINE_DEDUP = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
numbered AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split
),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        '{_UPPER}', '{_LOWER}') AS key
    FROM numbered
),
judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""

DECONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS_SQL} AS words FROM benchmark),
windows AS (
    SELECT item_id, least(len(words), 13) AS width,
           unnest([array_to_string(words[i:i + 12], ' ')
                   FOR i IN generate_series(1, greatest(len(words) - 12, 1))]) AS passage
    FROM items WHERE len(words) > 0
),
passages AS (
    SELECT doc_id, unnest(generate_series(1, len(words) - width + 1)) AS start,
           unnest([array_to_string(words[i:i + width - 1], ' ')
                   FOR i IN generate_series(1, len(words) - width + 1)]) AS passage
    FROM docs, (SELECT DISTINCT width FROM windows)
),
hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + width)) AS place
    FROM passages JOIN windows USING (passage)
),
totals AS (
    SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
           count(DISTINCT item_id) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256
    FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id
)
SELECT *, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated FROM totals
"""

EXACT_TOP_K = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT asking.vec_id AS query_id, found.vec_id,
           list_inner_product(asking.vector, found.vector)::BIGINT AS score
    FROM vectors AS asking JOIN vectors AS found ON asking.vec_id <> found.vec_id
    WHERE asking.vec_id % 20 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 20
"""
