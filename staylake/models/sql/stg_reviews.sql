SELECT DISTINCT ON (review_id)
       review_id, listing_id, review_date, reviewer_id, snapshot_date AS first_seen_snapshot
FROM typed_reviews
ORDER BY snapshot_date NULLS LAST, _file_row, _source_file, _loaded_at
