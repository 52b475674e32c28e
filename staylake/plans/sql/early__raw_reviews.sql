SELECT * FROM raw_reviews WHERE _loaded_at < TIMESTAMP '2026-01-01'
