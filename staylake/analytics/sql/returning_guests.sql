WITH stays AS (
    SELECT reviewer_id, year(review_date)::INTEGER AS year,
           min(year(review_date)) OVER (PARTITION BY reviewer_id) AS first_in_city,
           min(year(review_date)) OVER (PARTITION BY reviewer_id, listing_id) AS first_at_listing
    FROM stg_reviews
    WHERE reviewer_id IS NOT NULL AND listing_id IS NOT NULL AND review_date IS NOT NULL
)
SELECT year, count(*) AS reviews, count(DISTINCT reviewer_id) AS guests,
       count(DISTINCT reviewer_id) FILTER (first_in_city < year) AS back_in_city,
       count(DISTINCT reviewer_id) FILTER (first_at_listing < year) AS back_at_listing,
       back_in_city / guests AS returning_share
FROM stays
GROUP BY year
