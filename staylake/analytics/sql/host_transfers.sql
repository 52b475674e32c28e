SELECT listing_id, newer.snapshot_date, max(older.snapshot_date) AS previous_snapshot,
       arg_max(older.host_id, older.snapshot_date) AS from_host_id, newer.host_id AS to_host_id,
       bool_or(older.host_id = newer.host_id) AS is_return
FROM listing_sightings newer
JOIN listing_sightings older USING (listing_id)
WHERE older.snapshot_date < newer.snapshot_date AND older.host_id IS NOT NULL
GROUP BY listing_id, newer.snapshot_date, newer.host_id
HAVING from_host_id <> to_host_id
