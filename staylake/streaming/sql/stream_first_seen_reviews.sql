SELECT review.*, max(seen.snapshot_date) AS last_seen_snapshot, count(*) AS times_seen
FROM fct_reviews review
JOIN typed_reviews seen ON seen.review_id IS NOT DISTINCT FROM review.review_id
GROUP BY ALL
