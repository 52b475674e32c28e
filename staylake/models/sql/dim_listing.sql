-- A version is an island of successive sightings that agree in all tracked attributes.
WITH islands AS (
    SELECT *, (neighbourhood, room_type, property_type, accommodates, bedrooms, beds, minimum_nights) AS state,
           lead(snapshot_date) OVER seen AS next_seen,
           row_number() OVER seen
               - row_number() OVER (PARTITION BY listing_id, state ORDER BY snapshot_date) AS island
    FROM listing_sightings
    WINDOW seen AS (PARTITION BY listing_id ORDER BY snapshot_date)
)
SELECT md5(listing_id || '-' || snapshot_date) AS listing_key, listing_id, listing_name, host_id,
       neighbourhood, room_type, property_type, accommodates, bedrooms, beds, minimum_nights,
       snapshot_date AS valid_from, arg_max_null(next_seen, snapshot_date) OVER version AS valid_to,
       valid_to IS NULL AS is_current
FROM islands
WINDOW version AS (PARTITION BY listing_id, state, island)
QUALIFY snapshot_date = min(snapshot_date) OVER version
UNION ALL BY NAME
SELECT '-1' AS listing_key, 'Unknown' AS listing_name, DATE '1900-01-01' AS valid_from, true AS is_current
