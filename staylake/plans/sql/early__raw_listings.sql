SELECT * FROM raw_listings WHERE _loaded_at < TIMESTAMP '2026-01-01'
