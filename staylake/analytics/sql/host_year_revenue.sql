WITH credited AS (
    SELECT e.*, coalesce(arg_max(host_id, snapshot_date) FILTER (snapshot_date <= last_day(month_start)),
                         arg_min(host_id, snapshot_date)) AS holder
    FROM est_revenue_with_fallback e
    JOIN listing_sightings s ON s.listing_id = e.listing_id AND host_id IS NOT NULL
    GROUP BY ALL
)
SELECT holder AS host_id, year(month_start)::INT AS year, review_rate,
       count(DISTINCT listing_id) AS listing_count, count(*) AS listing_months,
       avg(est_occupancy) AS avg_occupancy, sum(est_revenue) AS est_revenue
FROM credited
GROUP BY ALL
