WITH windows AS (
    SELECT doc_id, start, md5_number(array_to_string(words[start : start + 49], ' ')) AS passage
    FROM document_words, unnest(range(1, len(words) - 48)) AS starts(start)
), repeats AS (
    SELECT doc_id, start FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
), covered AS (
    SELECT DISTINCT doc_id, place FROM repeats, unnest(range(start, start + 50)) AS places(place)
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM document_words
), remains AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM placed ANTI JOIN covered USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept_text, '')) AS kept_sha256
FROM document_words LEFT JOIN remains USING (doc_id)
