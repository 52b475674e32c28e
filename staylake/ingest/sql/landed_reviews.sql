SELECT payload[1] AS listing_id, payload[2] AS id, payload[3] AS date, payload[4] AS reviewer_id,
       payload[5] AS reviewer_name, payload[6] AS comments, _source_file, _file_row, _loaded_at
FROM landed_rows
WHERE feed = 'reviews'
