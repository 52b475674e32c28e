SELECT model AS relation, row_count FROM build_warehouse
UNION ALL SELECT 'raw_calendar', count(*) FROM raw_calendar
UNION ALL SELECT 'raw_listings', count(*) FROM raw_listings
UNION ALL SELECT 'raw_reviews', count(*) FROM raw_reviews
