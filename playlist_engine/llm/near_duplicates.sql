WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[i : i + 4], ' ')
        FOR i IN range(1, least(len(words), greatest(len(words) - 4, 1)) + 1)]) AS shingles
    FROM (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents)),
held AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id AS src, b.doc_id AS dst
    FROM held a JOIN held b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION SELECT doc_id, dst FROM reachable JOIN links ON src = other)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reachable GROUP BY doc_id) USING (doc_id)
