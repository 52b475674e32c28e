SELECT snapshot_date, count(*) AS total_rows, count(DISTINCT listing_id) AS listings,
       count(DISTINCT (listing_id, calendar_date)) AS nights
FROM stg_calendar
WHERE listing_id IS NOT NULL AND calendar_date IS NOT NULL
GROUP BY ALL
