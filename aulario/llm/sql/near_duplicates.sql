WITH RECURSIVE lowered AS (
    SELECT doc_id,
        [translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') FOR word IN words] AS words
    FROM document_words
), shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[start : start + 1], ' ') AS shingle
    FROM lowered, unnest(range(1, greatest(len(words), 2))) AS starts(start)
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM lowered LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS n_shared
    FROM shingles AS one JOIN shingles AS other USING (shingle)
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b
    FROM shared JOIN sizes AS one ON a = one.doc_id JOIN sizes AS other ON b = other.doc_id
    WHERE 100 * n_shared >= 80 * (one.n_shingles + other.n_shingles - n_shared)
), reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other_id = a
)
SELECT doc_id, n_shingles, min(other_id) AS component_id, doc_id = min(other_id) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
