SELECT * FROM landed_calendar WHERE _source_file IN (SELECT path FROM pending_files WHERE folder_is_sound)
