-- Groups from all pairs of documents that share a shingle, in DuckDB's SQL over the view documents.
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT doc_id, unnest(list_distinct(
        [array_to_string(words[n:n + 4], ' ') FOR n IN generate_series(1, greatest(len(words) - 4, 1))])) AS shingle
    FROM worded
    WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT r.doc_id, l.other FROM reachable r JOIN links l ON l.doc_id = r.reached
)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = r.doc_id) AS n_shingles, min(reached) AS component_id,
       doc_id = component_id AS kept
FROM reachable r
GROUP BY doc_id
