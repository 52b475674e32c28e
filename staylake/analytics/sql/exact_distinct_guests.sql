SELECT CASE WHEN grouping(neighbourhood) = 1 THEN 'all'
            WHEN grouping(year) = 1 THEN 'neighbourhood' ELSE 'year' END AS level,
       neighbourhood, year, count(*) AS reviews, count(DISTINCT reviewer_id) AS guests
FROM (SELECT *, year(review_date)::INT AS year FROM fct_reviews)
LEFT JOIN current_neighbourhoods USING (listing_id)
WHERE reviewer_id IS NOT NULL AND review_date IS NOT NULL
GROUP BY ROLLUP (neighbourhood, year)
HAVING count(*) > 0
