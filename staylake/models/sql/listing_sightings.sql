SELECT DISTINCT ON (listing_id, snapshot_date)
       * EXCLUDE (license, latitude, longitude, amenities, _source_file, _file_row, _loaded_at),
       count(*) OVER (PARTITION BY listing_id, snapshot_date) AS copies
FROM typed_listings
WHERE listing_id IS NOT NULL AND snapshot_date IS NOT NULL
ORDER BY _file_row, _source_file, _loaded_at
