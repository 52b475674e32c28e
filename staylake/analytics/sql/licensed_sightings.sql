SELECT DISTINCT ON (listing_id, snapshot_date)
       listing_id, snapshot_date, neighbourhood, host_id, minimum_nights, license,
       if(regexp_matches(license, '[0-9]'),
          translate(trim(license, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
          NULL) AS permit
FROM typed_listings
WHERE listing_id IS NOT NULL AND snapshot_date IS NOT NULL
ORDER BY _file_row, _source_file, _loaded_at
