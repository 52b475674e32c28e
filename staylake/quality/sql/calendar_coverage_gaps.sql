SELECT listing_id, snapshot_date,
       lag(calendar_date) OVER (PARTITION BY listing_id, snapshot_date ORDER BY calendar_date) + 1 AS gap_start,
       calendar_date - 1 AS gap_end, (calendar_date - gap_start)::INT AS missing_nights
FROM calendar_nights
QUALIFY missing_nights > 0
