SELECT * FROM raw_calendar WHERE _loaded_at < TIMESTAMP '2026-01-01'
