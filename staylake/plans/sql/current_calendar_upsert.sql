SELECT DISTINCT ON (listing_id, calendar_date)
       listing_id, calendar_date, is_available, price, minimum_nights, snapshot_date,
       min(snapshot_date) OVER (PARTITION BY listing_id, calendar_date) AS first_snapshot
FROM calendar_nights
ORDER BY snapshot_date DESC
