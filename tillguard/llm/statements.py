"""DuckDB SQL reference implementations of some corpus queries, not intended to run at scale."""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i + 1 : i + 5], ' ')
                   FOR i IN range(greatest(len(words) - 4, 1))]) AS shingle
    FROM texts
    WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
),
links AS (
    SELECT a, b, common = x.n_shingles AND common = y.n_shingles AS is_copy
    FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
        FROM shingles x JOIN shingles y USING (shingle)
        GROUP BY ALL
    )
    JOIN sizes x ON x.doc_id = a
    JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 80 * (x.n_shingles + y.n_shingles - common)
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id,
       n_shingles,
       (SELECT min(other) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
       coalesce((SELECT min(b) FROM links WHERE a = doc_id AND is_copy), doc_id) AS class_id
FROM sizes
"""

ARCHIVED_PAGES_SQL = """
SELECT page_id,
       strlen(html) AS payload_bytes,
       sha1(html) AS payload_digest,
       CASE WHEN payload_bytes >= 1000 AND page_id < largest THEN 'revisit' ELSE 'response' END
           AS record_type,
       CASE WHEN record_type = 'revisit' THEN largest END AS refers_to
FROM (
    SELECT page_id, coalesce(html, '') AS html, max(page_id) OVER (PARTITION BY html) AS largest
    FROM pages
)
"""
