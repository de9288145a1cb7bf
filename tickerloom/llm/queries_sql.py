"""DuckDB reference queries that tests use to verify the corpus reports with exact expected results."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DUPLICATE_GROUPS = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE
words AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS list FROM documents),
placed AS (SELECT doc_id, len(list) AS n, unnest(list) AS word, generate_subscripts(list, 1) AS place FROM words),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w) AS shingle
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n - 3, 1)
),
sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n >= 80 * (x.n_shingles + y.n_shingles - n)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""
