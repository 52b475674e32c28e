SELECT *, bool_and(is_sound) OVER (PARTITION BY regexp_replace(path, '[^/]*$', '')) AS folder_is_sound
FROM validate_landing_files
WHERE path NOT IN (SELECT file_name FROM load_log WHERE status = 'Loaded')
