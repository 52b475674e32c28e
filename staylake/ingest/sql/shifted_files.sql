SELECT feed, _source_file, as_snapshot(_source_file) AS snapshot_date, count(*) AS total_rows,
       count(*) FILTER (is_suspect) AS suspect_rows
FROM (
    SELECT 'listings' AS feed, _source_file,
           room_type NOT IN ('Entire home/apt', 'Private room', 'Shared room', 'Hotel room') AS is_suspect
    FROM raw_listings
    UNION ALL
    SELECT 'calendar', _source_file, price IS NOT NULL AND coalesce(minimum_nights, maximum_nights) IS NULL
    FROM raw_calendar
)
GROUP BY feed, _source_file
HAVING suspect_rows > total_rows / 2
