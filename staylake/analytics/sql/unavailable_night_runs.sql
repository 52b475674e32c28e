SELECT listing_id, snapshot_date, min(calendar_date) AS run_start, max(calendar_date) AS run_end,
       count(*)::INT AS nights, (run_start - snapshot_date)::INT AS lead_days
FROM (
    SELECT *, calendar_date
        - (row_number() OVER (PARTITION BY listing_id, snapshot_date ORDER BY calendar_date))::INT AS island
    FROM calendar_nights
    WHERE NOT is_available
)
GROUP BY listing_id, snapshot_date, island
