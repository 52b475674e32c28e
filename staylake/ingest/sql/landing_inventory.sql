WITH tried AS (
    SELECT path, strlen(body) AS text_bytes, modified_at, count(load_id) AS attempts,
           max(last_load_time) AS last_attempt_at, list(status) AS statuses
    FROM landing_files
    LEFT JOIN load_log ON file_name = path
    GROUP BY ALL
)
SELECT path, feed, as_snapshot(path) AS snapshot_date, text_bytes, modified_at, attempts, last_attempt_at,
       CASE WHEN feed IS NULL THEN 'ignored'
            WHEN list_contains(statuses, 'Loaded') THEN 'loaded'
            WHEN list_contains(statuses, 'Load failed') THEN 'failed'
            ELSE 'new' END AS state
FROM tried
LEFT JOIN feed_columns ON path LIKE feed || '/%.csv.gz'
