"""Straightforward DuckDB reference queries for the jobs whose output is exactly defined."""

_ASCII_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD = r"'[^\x20\x09-\x0D]+'"

EXACT_DUPLICATE_GROUPS_SQL = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, text_sha256
FROM (SELECT doc_id, sha256({_ASCII_LOWER}) AS text_sha256 FROM documents)
WINDOW copies AS (PARTITION BY text_sha256)
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE
texts AS (SELECT doc_id, regexp_extract_all({_ASCII_LOWER}, {_WORD}) AS words FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM texts WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY ALL),
shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 75 * (x.size + y.size - common)
),
reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reachable JOIN links ON other = a
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM (SELECT doc_id, min(other) AS component_id FROM reachable GROUP BY ALL) LEFT JOIN sizes USING (doc_id)
"""

REPEATED_PASSAGE_REMOVAL_SQL = f"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD}) AS words FROM documents),
windows AS (
    SELECT doc_id, unnest(range(len(words) - 34)) AS start,
           unnest([array_to_string(words[i + 1:i + 35], ' ') FOR i IN range(len(words) - 34)]) AS passage
    FROM texts
),
repeated AS (SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY passage) > 1),
gone AS MATERIALIZED (SELECT DISTINCT doc_id, unnest(range(start, start + 35)) AS place FROM repeated),
runs AS (SELECT *, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS run FROM gone),
intervals AS (SELECT doc_id, {{'start': min(place), 'end': max(place) + 1}} AS span FROM runs GROUP BY doc_id, run),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
    ANTI JOIN gone USING (doc_id, place) GROUP BY ALL
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256, coalesce(removed, []) AS removed
FROM texts LEFT JOIN kept USING (doc_id)
LEFT JOIN (SELECT doc_id, list(span ORDER BY span) AS removed FROM intervals GROUP BY ALL) USING (doc_id)
"""
