WITH states AS (
    SELECT s.snapshot_date, listing_id, arg_max_null(neighbourhood, seen.snapshot_date) AS neighbourhood,
           bool_or(seen.snapshot_date = s.snapshot_date) AS is_here,
           bool_or(seen.snapshot_date IS NOT DISTINCT FROM previous_snapshot) AS was_here, count(*) AS times
    FROM snapshot_sequence s
    JOIN listing_sightings seen ON seen.snapshot_date <= s.snapshot_date
    GROUP BY s.snapshot_date, listing_id
)
SELECT snapshot_date, neighbourhood, count(*) FILTER (is_here AND times = 1) AS new_listings,
       count(*) FILTER (is_here AND was_here) AS kept_listings,
       count(*) FILTER (NOT was_here AND times > 1) AS returned_listings,
       count(*) FILTER (NOT is_here) AS gone_listings
FROM states
WHERE is_here OR was_here
GROUP BY ALL
