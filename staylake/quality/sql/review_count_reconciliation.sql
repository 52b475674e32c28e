WITH delivered AS (
    SELECT DISTINCT as_whole(r.listing_id) AS listing_id, as_snapshot(_source_file) AS snapshot_date,
           as_whole(r.id) AS review_id
    FROM raw_reviews r
)
SELECT listing_id, snapshot_date, any_value(number_of_reviews) AS stated_reviews,
       count(review_id) AS found_reviews,
       CASE WHEN count(copies) = 0 THEN 'no listing' WHEN stated_reviews IS NULL THEN 'not stated'
            WHEN stated_reviews = found_reviews THEN 'match' ELSE 'differs' END AS verdict
FROM listing_sightings
FULL JOIN (SELECT * FROM delivered WHERE COLUMNS(*) IS NOT NULL) USING (listing_id, snapshot_date)
GROUP BY listing_id, snapshot_date
