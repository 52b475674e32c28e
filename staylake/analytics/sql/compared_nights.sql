-- The nights that two successive calendars of a listing both hold with a flag.
WITH successive AS (
    SELECT listing_id, snapshot_date,
           lag(snapshot_date) OVER (PARTITION BY listing_id ORDER BY snapshot_date) AS previous_snapshot
    FROM calendar_nights
    GROUP BY listing_id, snapshot_date
)
SELECT successive.*, newer.calendar_date, older.is_available AS was_open, newer.is_available AS is_open
FROM successive
JOIN calendar_nights newer USING (listing_id, snapshot_date)
JOIN calendar_nights older
    ON older.listing_id = newer.listing_id AND older.calendar_date = newer.calendar_date
   AND older.snapshot_date = previous_snapshot
WHERE was_open IS NOT NULL AND is_open IS NOT NULL
