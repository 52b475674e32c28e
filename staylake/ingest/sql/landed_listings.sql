SELECT payload[1] AS id, payload[10] AS host_id, payload[40] AS room_type, payload[47] AS price,
       array_to_string(list_transform(payload, lambda v: ifnull(v, '<null>')), chr(31)) AS payload_text,
       _source_file, _file_row, _loaded_at
FROM landed_rows
WHERE feed = 'listings'
