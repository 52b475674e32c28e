SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_snapshot
FROM listing_sightings
GROUP BY snapshot_date
