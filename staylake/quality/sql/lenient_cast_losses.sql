WITH cells AS (
    UNPIVOT (
        SELECT 'calendar' AS feed, price, minimum_nights, maximum_nights FROM raw_calendar
        UNION ALL BY NAME
        SELECT 'listings' AS feed, accommodates, bedrooms, beds, price, minimum_nights, availability_365,
               number_of_reviews, review_scores_rating, host_response_rate, host_acceptance_rate,
               host_listings_count
        FROM raw_listings
        UNION ALL BY NAME
        SELECT 'reviews' AS feed, reviewer_id FROM raw_reviews
    ) ON COLUMNS(* EXCLUDE (feed)) INTO NAME column_name VALUE raw_value
)
SELECT feed, column_name, raw_value, count(*) AS n_records
FROM cells
WHERE CASE WHEN column_name = 'price' THEN as_money(raw_value) IS NULL
           WHEN column_name = 'review_scores_rating' THEN as_rating(raw_value) IS NULL
           WHEN ends_with(column_name, '_rate') THEN as_percent(raw_value) IS NULL
           ELSE as_whole(raw_value) IS NULL END
GROUP BY ALL
