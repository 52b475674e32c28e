SELECT listing_id, date_trunc('month', review_date)::DATE AS month_start, count(*) AS reviews_in_month
FROM fct_reviews
WHERE listing_id IS NOT NULL AND review_date IS NOT NULL
GROUP BY ALL
