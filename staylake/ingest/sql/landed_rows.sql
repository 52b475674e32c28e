-- The data records of sound files, with their values in the order of the feed's raw table.
SELECT record.feed,
       list_transform(expected, lambda name: nullif(nullif(nullif(
           record.fields[list_position(header.fields, name)], ''), 'N/A'), 'NULL')) AS payload,
       path AS _source_file, record.number AS _file_row, TIMESTAMP '2026-11-05' AS _loaded_at
FROM landed_records record
JOIN landed_records header USING (path)
JOIN feed_columns ON feed_columns.feed = record.feed
WHERE record.number > 0 AND header.number = 0
  AND path IN (SELECT path FROM validate_landing_files WHERE is_sound)
