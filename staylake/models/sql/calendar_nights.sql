SELECT listing_id, calendar_date, snapshot_date, is_available, price, minimum_nights, maximum_nights,
       count(*) OVER night AS copies,
       count(DISTINCT (is_available, price, minimum_nights, maximum_nights)::VARCHAR) OVER night > 1
           AS has_conflict
FROM typed_calendar
WHERE listing_id IS NOT NULL AND calendar_date IS NOT NULL AND snapshot_date IS NOT NULL
WINDOW night AS (PARTITION BY listing_id, calendar_date, snapshot_date)
QUALIFY row_number() OVER (night ORDER BY _file_row, _source_file, _loaded_at) = 1
