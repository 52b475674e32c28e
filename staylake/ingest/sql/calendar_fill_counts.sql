SELECT as_snapshot(_source_file) AS snapshot_date, count(*) AS total_rows,
       count(*) FILTER (minimum_nights IS NOT NULL) AS min_nights_filled,
       count(*) FILTER (price IS NOT NULL) AS price_filled
FROM raw_calendar
GROUP BY ALL
