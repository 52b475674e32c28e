WITH RECURSIVE polish AS (
    SELECT 0 AS sweep, neighbourhood, room_type, ln(price) AS y, 0::DOUBLE AS area, 0::DOUBLE AS room
    FROM listing_sightings
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM listing_sightings)
      AND price > 0 AND neighbourhood IS NOT NULL AND room_type IS NOT NULL
    UNION ALL
    SELECT *, median(y - area) OVER (PARTITION BY room_type)
    FROM (
        SELECT sweep + 1, neighbourhood, room_type, y, median(y - room) OVER (PARTITION BY neighbourhood) AS area
        FROM polish
        WHERE sweep < 10
    )
)
SELECT neighbourhood, room_type, count(*) AS peer_count, exp(area) AS neighbourhood_level,
       exp(room) AS room_factor, exp(area) * exp(room) AS expected_price
FROM polish
WHERE sweep = 10
GROUP BY ALL
