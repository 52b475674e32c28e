WITH newest AS (
    SELECT date_trunc('month', max(snapshot_date)) AS month FROM stg_listings
), bands AS (
    SELECT listing_id, (least(10, greatest(-5, floor(min(price_gap_pct) * 10))) * 0.1)::DECIMAL(2, 1) AS gap_band,
           unnest([0.305, 0.5, 0.72]::DOUBLE[]) AS review_rate
    FROM pricing_gap
    WHERE listing_id IS NOT NULL AND price_gap_pct IS NOT NULL
    GROUP BY listing_id
), past_year AS (
    SELECT e.* FROM est_occupancy e, newest WHERE month_start < month AND month_start >= month - INTERVAL 1 YEAR
)
SELECT gap_band, review_rate, count(DISTINCT listing_id) AS listing_count,
       count(DISTINCT past_year.listing_id) AS reviewed_listings,
       ifnull(sum(past_year.est_occupancy), 0) / 12 / listing_count AS avg_occupancy
FROM bands
LEFT JOIN past_year USING (listing_id, review_rate)
GROUP BY gap_band, review_rate
