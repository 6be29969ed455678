WITH passages AS (
    SELECT doc_id, unnest(range(1, len(words) - 33)) AS start, unnest(list_transform(
        range(1, len(words) - 33), lambda start: array_to_string(words[start:start + 34], ' ')
    )) AS passage
    FROM document_words
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 35)) AS place
    FROM passages
    WHERE passage IN (SELECT passage FROM passages GROUP BY passage HAVING count(*) > 1)
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place FROM document_words)
    ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM document_words LEFT JOIN kept USING (doc_id)
