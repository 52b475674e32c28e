WITH limited AS (SELECT * FROM licensed_sightings WHERE minimum_nights IS NOT NULL)
SELECT n.listing_id, n.snapshot_date, p.snapshot_date AS previous_snapshot, p.minimum_nights AS previous_minimum,
       n.minimum_nights, n.minimum_nights >= 30 AS to_long_stay,
       p.permit IS NOT NULL AS had_permit, n.permit IS NOT NULL AS has_permit
FROM limited n
ASOF JOIN limited p ON p.listing_id = n.listing_id AND n.snapshot_date > p.snapshot_date
WHERE least(p.minimum_nights, n.minimum_nights) < 30 AND greatest(p.minimum_nights, n.minimum_nights) >= 30
