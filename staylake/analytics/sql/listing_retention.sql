WITH cohorts AS (
    SELECT listing_id, min(snapshot_date) AS first_seen, arg_min_null(room_type, snapshot_date) AS room_type
    FROM listing_sightings
    GROUP BY listing_id
), states AS (
    SELECT first_seen, c.room_type, s.snapshot_date, seen.listing_id IS NOT NULL AS is_here,
           bool_and(seen.listing_id IS NOT NULL) OVER (PARTITION BY c.listing_id ORDER BY s.snapshot_date) AS has_stayed
    FROM cohorts c
    JOIN snapshot_sequence s ON s.snapshot_date >= first_seen
    LEFT JOIN listing_sightings seen ON seen.listing_id = c.listing_id AND seen.snapshot_date = s.snapshot_date
)
SELECT first_seen, room_type, snapshot_date, count(*) AS cohort_size, count(*) FILTER (is_here) AS listed,
       count(*) FILTER (has_stayed) AS never_left, listed / cohort_size AS retention
FROM states
GROUP BY first_seen, room_type, snapshot_date
