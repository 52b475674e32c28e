SELECT newer.snapshot_date, newer.neighbourhood, previous_snapshot, count(*) AS matched_listings,
       count(*) FILTER (newer.price > older.price) AS raised,
       count(*) FILTER (newer.price < older.price) AS lowered,
       median(newer.price::DOUBLE / older.price::DOUBLE) AS median_ratio
FROM listing_sightings newer
JOIN snapshot_sequence USING (snapshot_date)
JOIN listing_sightings older ON older.listing_id = newer.listing_id AND older.snapshot_date = previous_snapshot
WHERE newer.price > 0 AND older.price > 0
GROUP BY ALL
