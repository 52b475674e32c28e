WITH parsed AS (
    -- DuckDB would let a trailing comma pass.
    SELECT *, if(json_valid(amenities) AND NOT regexp_matches(amenities, ',\s*\]\s*$'), amenities, 'null')::JSON AS list
    FROM whole_sightings
), taken AS (
    SELECT snapshot_date, list ->> '$[*]' AS names, (price_gap_pct * 10000)::BIGINT * 10 AS gap
    FROM parsed LEFT JOIN pricing_gap_history USING (listing_id, snapshot_date)
    WHERE json_type(list) = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(list, '$[*]'))
), paired AS (
    SELECT snapshot_date, amenity, gap, list_contains(names, amenity) AS has_it
    FROM (SELECT DISTINCT snapshot_date, unnest(names) AS amenity FROM taken) JOIN taken USING (snapshot_date)
)
SELECT snapshot_date, amenity, count(*) FILTER (has_it) AS listing_count, listing_count / count(*) AS listing_share,
       ((median(gap) FILTER (has_it))::BIGINT * 0.00001)::DECIMAL(19, 5) AS median_gap_with,
       ((median(gap) FILTER (NOT has_it))::BIGINT * 0.00001)::DECIMAL(19, 5) AS median_gap_without
FROM paired
GROUP BY snapshot_date, amenity
