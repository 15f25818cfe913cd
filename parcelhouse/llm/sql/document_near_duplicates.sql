-- The components of all pairs of documents whose word pairs overlap in 80 percent of their union.
WITH RECURSIVE split AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
), sets AS (
    SELECT
        doc_id,
        if(len(words) < 2, words, list_distinct([p[1] || ' ' || p[2] FOR p IN list_zip(words, words[2:], true)])) AS s
    FROM split
), members AS (
    SELECT doc_id, len(s) AS n, unnest(s) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id AS source, b.doc_id AS target
    FROM members a
    JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n
    HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION
    SELECT doc_id, target FROM reached JOIN links ON source = other
)
SELECT doc_id, any_value(len(s)) AS n_shingles, min(other) AS component_id, doc_id = component_id AS kept
FROM sets
JOIN reached USING (doc_id)
GROUP BY doc_id
