WITH cells (model, column_name, snapshot_date, is_null) AS (
    SELECT 'stg_calendar', 'listing_id', snapshot_date, listing_id IS NULL FROM stg_calendar
    UNION ALL SELECT 'stg_calendar', 'price', snapshot_date, price IS NULL FROM stg_calendar
    UNION ALL SELECT 'stg_listings', 'listing_id', snapshot_date, listing_id IS NULL FROM stg_listings
    UNION ALL SELECT 'stg_listings', 'host_id', snapshot_date, host_id IS NULL FROM stg_listings
    UNION ALL SELECT 'stg_hosts', 'host_id', snapshot_date, host_id IS NULL FROM stg_hosts
    UNION ALL SELECT 'stg_reviews', 'review_id', first_seen_snapshot, review_id IS NULL FROM stg_reviews
    UNION ALL SELECT 'stg_reviews', 'listing_id', first_seen_snapshot, listing_id IS NULL FROM stg_reviews
)
SELECT model, column_name, snapshot_date, count(*) FILTER (is_null) AS null_rows, count(*) AS total_rows,
       if(column_name = 'price', 'warn', 'error') AS severity
FROM cells
GROUP BY ALL
HAVING null_rows > 0
