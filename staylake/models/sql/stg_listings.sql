SELECT * EXCLUDE (license, latitude, longitude, amenities, _source_file, _file_row, _loaded_at) FROM typed_listings
