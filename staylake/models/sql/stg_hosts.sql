SELECT DISTINCT ON (host_id, snapshot_date) * EXCLUDE (_source_file, _file_row, _loaded_at)
FROM typed_hosts
ORDER BY _file_row, _source_file, _loaded_at
