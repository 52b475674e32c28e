SELECT feed, as_snapshot(path) AS snapshot_date, array_to_string(fields, ',') AS header,
       count(*) AS file_count, len(fields)::INT AS column_count,
       ifnull(array_to_string([name FOR name IN expected IF NOT list_contains(fields, name)], ','), '')
           AS missing_columns,
       ifnull(array_to_string([name FOR name IN fields IF NOT list_contains(expected, name)], ','), '')
           AS unknown_columns,
       len(list_filter(fields, lambda name, i:
           list_contains(expected, name) AND expected[i] IS DISTINCT FROM name))::INT AS misplaced_count
FROM landed_records
JOIN feed_columns USING (feed)
WHERE number = 0
GROUP BY feed, snapshot_date, fields, expected
