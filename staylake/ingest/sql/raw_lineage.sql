SELECT *, as_snapshot(_source_file) AS snapshot_date
FROM (
    SELECT 'calendar' AS feed, _source_file, _file_row, _loaded_at FROM raw_calendar
    UNION ALL SELECT 'listings', _source_file, _file_row, _loaded_at FROM raw_listings
    UNION ALL SELECT 'reviews', _source_file, _file_row, _loaded_at FROM raw_reviews
)
