WITH worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(ifnull(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, generate_subscripts(words, 1) - 1 AS word, unnest([
        CASE WHEN words[i:i + 1] = ['cc', 'by'] THEN 'cc-by'
             WHEN words[i:i + 2] = ['general', 'public', 'license'] THEN 'gpl'
             WHEN words[i:i + 2] = ['all', 'rights', 'reserved'] THEN 'reserved' END
        FOR i IN range(1, len(words) + 1)]) AS label
    FROM worded
)
SELECT doc_id, any_value(len(words)) AS n_words, count(label) AS n_base, min(word) AS first_word,
       max(word) AS last_word, ifnull(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded
LEFT JOIN (SELECT * FROM places WHERE label IS NOT NULL) USING (doc_id)
GROUP BY doc_id
