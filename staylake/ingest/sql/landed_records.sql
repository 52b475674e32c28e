-- Every record of every data file, numbered from 0 for the header. The CSV grammar is spelled out
-- as regular expressions, so that it shares nothing with the reader it is compared with.
WITH grammar AS (
    SELECT '(?:"(?:[^"]|"")*"|[^",\n][^,\n]*|)' AS field, field || '(?:,' || field || ')*\r?\n' AS record
), lines AS (
    SELECT path, split_part(path, '/', 1) AS feed, field,
           regexp_full_match(body || E'\r\n', '(?:' || record || ')*') AS is_well_quoted,
           list_filter(regexp_extract_all(body || E'\r\n', record), lambda r: r NOT IN (E'\n', E'\r\n')) AS texts
    FROM landing_files, grammar
    WHERE feed IN ('calendar', 'listings', 'reviews') AND path LIKE '%/%.csv.gz'
), numbered AS (
    SELECT * EXCLUDE (texts), unnest(texts) AS text, generate_subscripts(texts, 1) - 1 AS number FROM lines
)
SELECT path, feed, is_well_quoted, number,
       list_transform(
           regexp_extract_all(regexp_replace(text, '\r?\n$', ','), field || ','),
           lambda f: if(f[1] = '"', replace(f[2:-3], '""', '"'), left(f, -1))
       ) AS fields
FROM numbered
