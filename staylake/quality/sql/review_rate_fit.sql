WITH published AS (
    SELECT DISTINCT ON (listing_id, snapshot_date)
           listing_id, snapshot_date, as_whole(estimated_occupancy_l365d) AS nights
    FROM typed_listings
    JOIN raw_listings USING (_source_file, _file_row, _loaded_at)
    WHERE listing_id IS NOT NULL AND snapshot_date IS NOT NULL
    ORDER BY _file_row, _source_file, _loaded_at
), compared AS (
    SELECT p.*, (SELECT ifnull(sum(e.est_occupancy * days_in_month), 0) FROM est_occupancy e
                 WHERE e.listing_id = p.listing_id AND e.review_rate = p.review_rate
                   AND date_diff('month', month_start, snapshot_date) BETWEEN 1 AND 12) - nights AS error
    FROM (SELECT *, unnest([0.305, 0.5, 0.72]::DOUBLE[]) AS review_rate FROM published) p
    WHERE nights IS NOT NULL
)
SELECT snapshot_date, review_rate, count(*) AS listing_count, avg(nights) AS avg_published_nights,
       avg(error) AS bias, avg(abs(error)) AS mean_absolute_error
FROM compared
GROUP BY ALL
