WITH kept AS (
    SELECT DISTINCT ON (review_id, snapshot_date) *
    FROM typed_reviews
    WHERE review_id IS NOT NULL AND snapshot_date IS NOT NULL
    ORDER BY _file_row, _source_file, _loaded_at
), reviews AS (
    SELECT review_id, arg_max_null(listing_id, snapshot_date) AS listing_id, min(snapshot_date) AS first_seen,
           max(snapshot_date) AS last_seen, count(DISTINCT [comments]) AS comment_versions,
           count(DISTINCT [review_date]) AS date_versions
    FROM kept
    GROUP BY review_id
), judged AS (
    SELECT *, EXISTS (SELECT 1 FROM kept WHERE kept.listing_id = reviews.listing_id AND snapshot_date > last_seen)
        AS is_withdrawn
    FROM reviews
)
SELECT * FROM judged WHERE is_withdrawn OR comment_versions + date_versions > 2
