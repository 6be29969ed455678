-- Each document's words, and the places at which a bare licence phrase stands.
WITH worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
),
places AS (
    SELECT doc_id, label, unnest(list_filter(
        range(len(words)),
        lambda place: words[place + 1] = phrase[1] AND words[place + 1 : place + len(phrase)] = phrase
    )) AS place
    FROM worded, (
        VALUES ('cc-by', ['cc', 'by']), ('gpl', ['general', 'public', 'license']),
               ('reserved', ['all', 'rights', 'reserved'])
    ) AS phrases(label, phrase)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN places USING (doc_id)
GROUP BY doc_id
