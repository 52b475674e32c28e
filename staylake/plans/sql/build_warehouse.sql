SELECT 'stg_calendar' AS model, 'staging' AS layer, 'view' AS materialized, count(*) AS row_count
FROM stg_calendar
UNION ALL SELECT 'stg_listings', 'staging', 'view', count(*) FROM stg_listings
UNION ALL SELECT 'stg_hosts', 'staging', 'view', count(*) FROM stg_hosts
UNION ALL SELECT 'stg_reviews', 'staging', 'view', count(*) FROM stg_reviews
UNION ALL SELECT 'dim_host', 'marts', 'table', count(*) FROM dim_host
UNION ALL SELECT 'dim_listing', 'marts', 'table', count(*) FROM dim_listing
UNION ALL SELECT 'dim_date', 'marts', 'table', DATE '2026-11-05' + 400 - DATE '2010-01-01'
UNION ALL SELECT 'fct_reviews', 'marts', 'table', count(*) FROM fct_reviews
UNION ALL SELECT 'fct_calendar_day', 'marts', 'incremental', count(*) FROM fct_calendar_day
UNION ALL SELECT 'est_occupancy', 'marts', 'table', count(*) FROM est_occupancy
UNION ALL SELECT 'pricing_gap', 'marts', 'table', count(*) FROM pricing_gap
