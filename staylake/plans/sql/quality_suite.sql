WITH versions AS (
    SELECT 'host ' || host_id AS entity, valid_from, valid_to, is_current FROM dim_host
    UNION ALL SELECT 'listing ' || listing_id, valid_from, valid_to, is_current FROM dim_listing
), counted (model, check_name, failures) AS (
    SELECT 'stg_calendar', 'not_null:listing_id', count(*) - count(listing_id) FROM stg_calendar
    UNION ALL SELECT 'stg_calendar', 'not_null:price', count(*) - count(price) FROM stg_calendar
    UNION ALL SELECT 'stg_listings', 'not_null:listing_id', count(*) - count(listing_id) FROM stg_listings
    UNION ALL SELECT 'stg_listings', 'not_null:host_id', count(*) - count(host_id) FROM stg_listings
    UNION ALL SELECT 'stg_hosts', 'not_null:host_id', count(*) - count(host_id) FROM stg_hosts
    UNION ALL SELECT 'stg_reviews', 'not_null:review_id', count(*) - count(review_id) FROM stg_reviews
    UNION ALL SELECT 'stg_reviews', 'not_null:listing_id', count(*) - count(listing_id) FROM stg_reviews
    UNION ALL SELECT 'fct_reviews', 'not_null:review_id', count(*) - count(review_id) FROM fct_reviews
    UNION ALL SELECT 'fct_calendar_day', 'not_null:calendar_day_key', count(*) - count(calendar_day_key)
              FROM fct_calendar_day
    UNION ALL SELECT 'dim_host', 'not_null:host_key', count(*) - count(host_key) FROM dim_host
    UNION ALL SELECT 'dim_listing', 'not_null:listing_key', count(*) - count(listing_key) FROM dim_listing
    UNION ALL SELECT 'stg_reviews', 'unique', count(*)
              FROM (SELECT 1 FROM stg_reviews GROUP BY review_id HAVING count(review_id) > 1)
    UNION ALL SELECT 'fct_reviews', 'unique', count(*)
              FROM (SELECT 1 FROM fct_reviews GROUP BY review_id HAVING count(review_id) > 1)
    UNION ALL SELECT 'fct_calendar_day', 'unique', count(*)
              FROM (SELECT 1 FROM fct_calendar_day GROUP BY calendar_day_key HAVING count(calendar_day_key) > 1)
    UNION ALL SELECT 'dim_host', 'unique', count(*)
              FROM (SELECT 1 FROM dim_host GROUP BY host_key HAVING count(host_key) > 1)
    UNION ALL SELECT 'dim_listing', 'unique', count(*)
              FROM (SELECT 1 FROM dim_listing GROUP BY listing_key HAVING count(listing_key) > 1)
    UNION ALL SELECT 'stg_calendar', 'unique_grain', count(*) FROM check_unique_grain WHERE model = 'stg_calendar'
    UNION ALL SELECT 'stg_listings', 'unique_grain', count(*) FROM check_unique_grain WHERE model = 'stg_listings'
    UNION ALL SELECT 'stg_hosts', 'unique_grain', count(*)
              FROM (SELECT 1 FROM stg_hosts GROUP BY host_id, snapshot_date HAVING count(*) > 1)
    UNION ALL SELECT 'est_occupancy', 'unique_grain', count(*)
              FROM (SELECT 1 FROM est_occupancy GROUP BY listing_id, month_start, review_rate HAVING count(*) > 1)
    UNION ALL SELECT 'fct_calendar_day', 'relationship:listing_key', count(*)
              FROM fct_calendar_day ANTI JOIN dim_listing USING (listing_key)
    UNION ALL SELECT 'fct_calendar_day', 'relationship:host_key', count(*)
              FROM fct_calendar_day ANTI JOIN dim_host USING (host_key)
    UNION ALL SELECT 'fct_calendar_day', 'orphan_share', count(*) FROM check_orphan_share WHERE status = 'warn'
    UNION ALL SELECT 'stg_listings', 'room_types', count(*) FROM check_room_types
    UNION ALL SELECT 'stg_listings', 'positive_prices', count(*) FROM check_positive_prices
    UNION ALL SELECT 'est_occupancy', 'bounds', ifnull(sum(out_of_bounds), 0)::BIGINT FROM check_occupancy_bounds
    UNION ALL SELECT 'dimensions', 'history', count(*) FROM (
        SELECT a.entity
        FROM versions a ASOF JOIN versions b ON a.entity = b.entity AND a.valid_from < b.valid_from
        WHERE b.valid_from < a.valid_to
        UNION ALL
        SELECT entity FROM versions WHERE entity IS NOT NULL GROUP BY ALL HAVING sum(is_current::INT) <> 1
    )
)
SELECT *, CASE WHEN failures = 0 THEN 'pass'
               WHEN check_name IN ('not_null:price', 'orphan_share', 'positive_prices') THEN 'warn'
               ELSE 'error' END AS status
FROM counted
