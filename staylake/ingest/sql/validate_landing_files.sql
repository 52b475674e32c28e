WITH shapes AS (
    SELECT path, any_value(fields) FILTER (number = 0) AS header, count(*) - 1 AS records,
           bool_and(is_well_quoted) AND count(DISTINCT len(fields)) = 1 AS is_regular
    FROM landed_records
    GROUP BY path
), judged AS (
    SELECT path, feed, ifnull(records, 0) AS records,
           CASE WHEN len(list_intersect(header, expected)) < len(header) THEN 'bad header'
                WHEN NOT is_regular THEN 'bad record' END AS problem
    FROM landing_files
    JOIN feed_columns ON path LIKE feed || '/%.csv.gz'
    LEFT JOIN shapes USING (path)
)
SELECT path, feed, problem IS NULL AS is_sound, problem, if(is_sound, records, NULL) AS record_count
FROM judged
