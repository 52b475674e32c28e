SELECT snapshot_date, date_diff('month', review_date, snapshot_date)::INTEGER AS months_back,
       count(*) AS reviews, count(*) FILTER (first_seen_snapshot > snapshot_date) AS came_later,
       1 - came_later / reviews AS completeness
FROM stg_reviews
JOIN (SELECT DISTINCT listing_id, snapshot_date FROM typed_reviews) USING (listing_id)
WHERE review_id IS NOT NULL AND first_seen_snapshot IS NOT NULL AND review_date < date_trunc('month', snapshot_date)
GROUP BY snapshot_date, months_back
