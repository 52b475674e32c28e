WITH affected AS (
    SELECT min(snapshot_date) AS since
    FROM raw_lineage
    WHERE feed <> 'reviews' AND _loaded_at >= TIMESTAMP '2026-01-01'
), repaired AS (
    SELECT *, true AS reprocessed FROM fct_calendar_day WHERE snapshot_date >= (SELECT since FROM affected)
    UNION ALL
    SELECT *, false FROM fct_calendar_day_incremental
    WHERE (snapshot_date >= (SELECT since FROM affected)) IS NOT TRUE
), stored AS (
    SELECT DISTINCT calendar_day_key, listing_key || host_key AS links FROM fct_calendar_day_incremental
)
SELECT snapshot_date, reprocessed,
       (SELECT count(*) FROM fct_calendar_day_incremental f
        WHERE f.snapshot_date IS NOT DISTINCT FROM repaired.snapshot_date) AS rows_before,
       count(*) AS rows_after,
       count(DISTINCT calendar_day_key) FILTER (links IS NULL) AS keys_inserted,
       count(DISTINCT calendar_day_key) FILTER (links <> listing_key || host_key) AS keys_changed
FROM repaired
LEFT JOIN stored USING (calendar_day_key)
GROUP BY snapshot_date, reprocessed
