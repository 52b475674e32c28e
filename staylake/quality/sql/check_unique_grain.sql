SELECT *, count(*) AS n_records
FROM (
    SELECT 'stg_calendar' AS model, listing_id, calendar_date, snapshot_date FROM stg_calendar
    UNION ALL SELECT 'stg_listings', listing_id, NULL, snapshot_date FROM stg_listings
)
GROUP BY ALL
HAVING n_records > 1
