SELECT dim, missing_key, count(*) AS fact_rows, min(snapshot_date) AS first_snapshot,
       max(snapshot_date) AS last_snapshot
FROM (
    SELECT 'dim_listing' AS dim, listing_key AS missing_key, snapshot_date
    FROM fct_calendar_day_incremental ANTI JOIN dim_listing USING (listing_key)
    UNION ALL
    SELECT 'dim_host', host_key, snapshot_date
    FROM fct_calendar_day_incremental ANTI JOIN dim_host USING (host_key)
)
GROUP BY ALL
