WITH batch AS (
    SELECT * FROM fct_calendar_day
    WHERE snapshot_date >= ifnull((SELECT max(snapshot_date) FROM early__fct_calendar_day), DATE '1900-01-01')
)
SELECT * FROM early__fct_calendar_day ANTI JOIN batch USING (calendar_day_key)
UNION ALL
SELECT * FROM batch
