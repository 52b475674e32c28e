WITH version AS (
    SELECT DISTINCT ON (listing_id) * FROM dim_listing WHERE valid_from <= DATE '2026-01-15' ORDER BY valid_from DESC
), seen AS (
    SELECT DISTINCT ON (listing_id) * FROM listing_sightings
    WHERE snapshot_date <= DATE '2026-01-15' ORDER BY snapshot_date DESC
), host AS (
    SELECT DISTINCT ON (host_id) * FROM dim_host WHERE valid_from <= DATE '2026-01-15' ORDER BY valid_from DESC
)
SELECT listing_id, listing_key, version.neighbourhood, version.room_type, version.accommodates,
       snapshot_date AS last_seen, price, seen.host_id, ifnull(host_key, '-1') AS host_key, is_superhost
FROM version
JOIN seen USING (listing_id)
LEFT JOIN host ON host.host_id = seen.host_id
