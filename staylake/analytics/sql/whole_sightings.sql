SELECT DISTINCT ON (listing_id, snapshot_date) *
FROM typed_listings
WHERE listing_id IS NOT NULL AND snapshot_date IS NOT NULL
ORDER BY _file_row, _source_file, _loaded_at
