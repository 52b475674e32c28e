SELECT as_whole(r.host_id) AS host_id, r.host_name, as_day(r.host_since) AS host_since,
       r.host_response_time,
       (as_percent(r.host_response_rate) * 0.01)::DECIMAL(38, 6) AS host_response_rate,
       (as_percent(r.host_acceptance_rate) * 0.01)::DECIMAL(38, 6) AS host_acceptance_rate,
       r.host_is_superhost = 't' AS is_superhost,
       as_whole(r.host_listings_count) AS host_listings_count,
       r.host_identity_verified = 't' AS is_identity_verified,
       as_snapshot(_source_file) AS snapshot_date, _source_file, _file_row, _loaded_at
FROM raw_listings r
WHERE as_whole(r.host_id) IS NOT NULL AND (as_day(r.host_since) IS NULL) = (r.host_since IS NULL)
