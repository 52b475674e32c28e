SELECT replace(table_name, 'raw_', '') AS feed, list(column_name ORDER BY column_index) AS expected
FROM duckdb_columns()
WHERE table_name IN ('raw_calendar', 'raw_listings', 'raw_reviews') AND NOT starts_with(column_name, '_')
GROUP BY table_name
