WITH scenarios AS (
    SELECT listing_id, review_date - (day(review_date) - 1)::INT AS month_start,
           unnest([0.305, 0.5, 0.72]::DOUBLE[]) AS review_rate
    FROM fct_reviews
)
SELECT listing_id, month_start, review_rate, reviews_in_month, avg_price, avg_min_nights,
       ((month_start + INTERVAL 1 MONTH)::DATE - month_start)::INT AS days_in_month,
       reviews_in_month / review_rate AS est_bookings,
       est_bookings * if(avg_min_nights > 3, avg_min_nights, 3) AS est_nights,
       if(month_start IS NULL, NULL, least(0.7::DOUBLE, est_nights / days_in_month)) AS est_occupancy,
       est_occupancy * days_in_month * ifnull(avg_price, 0) AS est_revenue
FROM (SELECT *, count(*) AS reviews_in_month FROM scenarios GROUP BY ALL)
LEFT JOIN monthly_calendar USING (listing_id, month_start)
