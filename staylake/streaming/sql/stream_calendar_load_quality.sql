SELECT _loaded_at::DATE AS load_day, snapshot_date, count(*) FILTER (is_raw) AS total_rows,
       total_rows - count(*) FILTER (NOT is_raw) AS rejected_rows,
       count(*) FILTER (NOT is_raw AND listing_id IS NULL) AS null_id_rows,
       count(*) FILTER (NOT is_raw AND price IS NULL) AS null_price_rows,
       CASE WHEN rejected_rows > 0 OR null_id_rows > 0 THEN 'error'
            WHEN null_price_rows > 0 THEN 'warn' ELSE 'pass' END AS status
FROM (
    SELECT *, true AS is_raw FROM raw_lineage WHERE feed = 'calendar'
    UNION ALL BY NAME
    SELECT *, false AS is_raw FROM stg_calendar
)
GROUP BY load_day, snapshot_date
