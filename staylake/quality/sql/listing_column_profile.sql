SELECT as_snapshot(_source_file) AS snapshot_date, column_name, count(*) AS total_rows,
       count(text) AS filled_rows, count(DISTINCT text) AS distinct_values,
       max(length(text))::INT AS max_length
FROM raw_listings UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS('^[a-z]')))
GROUP BY ALL
