WITH located AS (
    SELECT listing_id, room_type, price, as_degrees(latitude) AS y, as_degrees(longitude) AS x
    FROM whole_sightings
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM whole_sightings)
      AND price > 0 AND y BETWEEN -90 AND 90 AND x BETWEEN -180 AND 180
), pairs AS (
    SELECT a.listing_id, b.listing_id AS comparable_id,
           floor(0.5 + 12742000 * asin(least(1, sqrt(sin(radians(b.y - a.y) / 2) ** 2
               + cos(radians(a.y)) * cos(radians(b.y)) * sin(radians(b.x - a.x) / 2) ** 2))))::INT AS distance_m,
           a.price, b.price AS comparable_price
    FROM located a JOIN located b ON a.room_type = b.room_type AND a.listing_id <> b.listing_id
)
SELECT listing_id, row_number() OVER (PARTITION BY listing_id ORDER BY distance_m, comparable_id)::INT AS position,
       * EXCLUDE (listing_id)
FROM pairs
WHERE distance_m <= 2000
QUALIFY position <= 5
