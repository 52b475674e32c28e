WITH months AS (
    SELECT listing_id, snapshot_date, date_trunc('month', calendar_date)::DATE AS month_start, avg(price) AS price
    FROM stg_calendar
    WHERE price > 0 AND calendar_date IS NOT NULL
    GROUP BY ALL
), levels AS (
    SELECT listing_id, snapshot_date, geomean(price) AS usual FROM months GROUP BY ALL HAVING count(*) > 1
)
SELECT snapshot_date, room_type, month_start, count(*) AS listings, geomean(months.price / usual) AS price_index
FROM months
JOIN levels USING (listing_id, snapshot_date)
LEFT JOIN listing_sightings USING (listing_id, snapshot_date)
GROUP BY snapshot_date, room_type, month_start
