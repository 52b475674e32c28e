WITH words AS (
    SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(lower(text), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS list FROM documents)
), grams AS (
    SELECT *, lag(word) OVER in_text AS second, lag(word, 2) OVER in_text AS third
    FROM words
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), elsewhere AS (
    SELECT doc_id, place,
           greatest(count(*) OVER () - count(*) OVER (PARTITION BY doc_id), 1) AS n0,
           count(*) OVER (PARTITION BY word) - count(*) OVER (PARTITION BY word, doc_id) AS n1,
           count(second) OVER (PARTITION BY word, second)
               - count(second) OVER (PARTITION BY word, second, doc_id) AS n2,
           count(third) OVER (PARTITION BY word, second, third)
               - count(third) OVER (PARTITION BY word, second, third, doc_id) AS n3
    FROM grams
), scored AS (
    SELECT doc_id, n3,
           CASE WHEN n3 > 0 THEN n3 / lag(n2) OVER in_text
                WHEN n2 > 0 THEN n2 / lag(n1) OVER in_text * pow(0.4, least(place, 3) - 2)
                WHEN n1 > 0 THEN n1 / n0 * pow(0.4, least(place, 3) - 1)
                ELSE 1 / n0 * pow(0.4, least(place, 3)) END AS score
    FROM elsewhere
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(score) AS n_words, count(*) FILTER (n3 > 0) AS n_matched,
       ifnull(sum(log10(score)), 0) AS log10_score, pow(10, -avg(log10(score))) AS perplexity
FROM documents
LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
