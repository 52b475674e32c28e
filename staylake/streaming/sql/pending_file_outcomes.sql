SELECT path AS file_name, upper(feed) AS table_name, if(is_sound, 'Loaded', 'Load failed') AS status,
       ifnull(record_count, 0) AS row_count, TIMESTAMP '2026-11-05' AS last_load_time
FROM pending_files
