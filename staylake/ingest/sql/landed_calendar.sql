SELECT payload[1] AS listing_id, payload[2] AS date, payload[3] AS available, payload[4] AS price,
       payload[5] AS adjusted_price, payload[6] AS minimum_nights, payload[7] AS maximum_nights,
       _source_file, _file_row, _loaded_at
FROM landed_rows
WHERE feed = 'calendar'
