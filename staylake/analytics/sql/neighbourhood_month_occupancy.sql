SELECT neighbourhood, month_start, review_rate, count(*) AS reviewed_listings,
       sum(reviews_in_month)::BIGINT AS reviews, avg(e.est_occupancy) AS avg_occupancy,
       sum(est_revenue) AS est_revenue
FROM est_occupancy e
LEFT JOIN current_neighbourhoods USING (listing_id)
WHERE listing_id IS NOT NULL AND month_start IS NOT NULL
GROUP BY ALL
