SELECT md5(concat(night.listing_id, '-', calendar_date, '-', night.snapshot_date)) AS calendar_day_key,
       ifnull(listing_key, '-1') AS listing_key, ifnull(host_key, '-1') AS host_key,
       night.* EXCLUDE (maximum_nights, _loaded_at)
FROM stg_calendar night
ASOF LEFT JOIN dim_listing listing
    ON listing.listing_id = night.listing_id AND listing.valid_from <= night.snapshot_date
LEFT JOIN listing_sightings seen
    ON seen.listing_id = night.listing_id AND seen.snapshot_date = night.snapshot_date
ASOF LEFT JOIN dim_host host
    ON host.host_id = seen.host_id AND host.valid_from <= night.snapshot_date
