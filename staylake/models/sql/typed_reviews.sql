SELECT as_whole(r.id) AS review_id, as_whole(r.listing_id) AS listing_id,
       as_day(r.date) AS review_date, as_whole(r.reviewer_id) AS reviewer_id,
       as_snapshot(_source_file) AS snapshot_date, r.comments, _source_file, _file_row, _loaded_at
FROM raw_reviews r
WHERE (as_whole(r.id) IS NULL) = (r.id IS NULL)
  AND (as_whole(r.listing_id) IS NULL) = (r.listing_id IS NULL)
  AND (as_day(r.date) IS NULL) = (r.date IS NULL)
