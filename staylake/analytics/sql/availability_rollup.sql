SELECT snapshot_date,
       CASE WHEN grouping(neighbourhood) = 1 THEN 'snapshot'
            WHEN grouping(room_type) = 1 THEN 'neighbourhood' ELSE 'room_type' END AS level,
       neighbourhood, room_type, count(*) AS row_count, count(DISTINCT fact.listing_id) AS listing_count,
       avg(is_available::INT) AS available_share, avg(price) AS avg_price
FROM fct_calendar_day fact
JOIN dim_listing USING (listing_key)
WHERE snapshot_date IS NOT NULL
GROUP BY snapshot_date, ROLLUP (neighbourhood, room_type)
