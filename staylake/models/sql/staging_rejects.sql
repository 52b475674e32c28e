WITH strict_values (model, column_name, raw_value, _source_file, _file_row, _loaded_at) AS (
    SELECT 'stg_calendar', unnest(['listing_id', 'date']), unnest([listing_id, date]),
           _source_file, _file_row, _loaded_at
    FROM raw_calendar
    UNION ALL
    SELECT 'stg_listings', unnest(['id', 'host_id']), unnest([id, host_id]),
           _source_file, _file_row, _loaded_at
    FROM raw_listings
    UNION ALL
    SELECT 'stg_hosts', unnest(['host_id', 'host_since']), unnest([host_id, host_since]),
           _source_file, _file_row, _loaded_at
    FROM raw_listings
    WHERE host_id IS NOT NULL
    UNION ALL
    SELECT 'stg_reviews', unnest(['id', 'listing_id', 'date']), unnest([id, listing_id, date]),
           _source_file, _file_row, _loaded_at
    FROM raw_reviews
)
SELECT *
FROM strict_values
WHERE raw_value IS NOT NULL
  AND if(column_name IN ('date', 'host_since'), as_day(raw_value) IS NULL, as_whole(raw_value) IS NULL)
