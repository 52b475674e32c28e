WITH priced AS (
    SELECT e.*, coalesce(arg_max(price, snapshot_date) FILTER (snapshot_date <= last_day(month_start)),
                         arg_min(price, snapshot_date)) AS own_price
    FROM est_occupancy e
    LEFT JOIN listing_sightings s ON s.listing_id = e.listing_id AND price IS NOT NULL
    WHERE e.listing_id IS NOT NULL AND month_start IS NOT NULL
    GROUP BY ALL
)
SELECT listing_id, month_start, review_rate, est_occupancy, ifnull(avg_price, own_price::DOUBLE) AS nightly_price,
       CASE WHEN nightly_price IS NULL THEN 'none' WHEN avg_price IS NULL THEN 'listing' ELSE 'calendar' END
           AS price_source,
       est_occupancy * days_in_month * ifnull(nightly_price, 0) AS est_revenue
FROM priced
