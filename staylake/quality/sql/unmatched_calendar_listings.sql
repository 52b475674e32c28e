WITH unmatched AS (
    SELECT listing_id, snapshot_date, count(*) AS fact_rows
    FROM fct_calendar_day
    WHERE listing_id IS NOT NULL AND snapshot_date IS NOT NULL AND '-1' IN (listing_key, host_key)
    GROUP BY ALL
)
SELECT listing_id, u.snapshot_date, fact_rows,
       CASE WHEN count(s.snapshot_date) = 0 THEN 'never listed'
            WHEN bool_and(s.snapshot_date > u.snapshot_date) THEN 'not yet listed'
            WHEN bool_and(s.snapshot_date <> u.snapshot_date) THEN 'missing from snapshot'
            ELSE 'host unknown' END AS reason,
       min(s.snapshot_date) AS first_listed
FROM unmatched u
LEFT JOIN listing_sightings s USING (listing_id)
GROUP BY listing_id, u.snapshot_date, fact_rows
