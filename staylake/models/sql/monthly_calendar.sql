WITH newest AS (
    SELECT *, date_trunc('month', calendar_date)::DATE AS month_start
    FROM stg_calendar
    WHERE listing_id IS NOT NULL AND calendar_date IS NOT NULL AND snapshot_date IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY listing_id, month_start ORDER BY snapshot_date DESC) = 1
)
SELECT listing_id, month_start, snapshot_date, count(*) AS row_count,
       count(DISTINCT calendar_date) AS nights_covered,
       count(*) FILTER (is_available) AS available_rows,
       mean(price) AS avg_price, mean(minimum_nights) AS avg_min_nights
FROM newest
GROUP BY ALL
