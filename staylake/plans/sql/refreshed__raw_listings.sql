-- Of the new rows, only the columns that the models read are spelled out.
WITH repair AS (
    SELECT ifnull(bool_and(is_sound), false) AS goes_ahead
    FROM validate_landing_files
    WHERE starts_with(path, 'listings/dt=2025-09-22/')
), landed AS (
    SELECT v['id'] AS id, v['name'] AS name, v['neighbourhood_cleansed'] AS neighbourhood_cleansed,
           v['room_type'] AS room_type, v['property_type'] AS property_type,
           v['accommodates'] AS accommodates, v['bedrooms'] AS bedrooms, v['beds'] AS beds,
           v['price'] AS price, v['minimum_nights'] AS minimum_nights, v['host_id'] AS host_id,
           v['host_since'] AS host_since, v['host_response_time'] AS host_response_time,
           v['host_response_rate'] AS host_response_rate, v['host_acceptance_rate'] AS host_acceptance_rate,
           v['host_is_superhost'] AS host_is_superhost, v['host_listings_count'] AS host_listings_count,
           v['host_identity_verified'] AS host_identity_verified, _source_file, _file_row, _loaded_at
    FROM (SELECT *, map(expected, payload) AS v FROM landed_rows JOIN feed_columns USING (feed))
    WHERE feed = 'listings'
), appended AS (
    SELECT * FROM raw_listings
    UNION ALL BY NAME
    SELECT * FROM landed WHERE _source_file IN (SELECT path FROM pending_files)
)
SELECT * FROM appended
WHERE NOT (contains(_source_file, 'dt=2025-09-22') AND (SELECT goes_ahead FROM repair))
UNION ALL BY NAME
SELECT * FROM landed
WHERE starts_with(_source_file, 'listings/dt=2025-09-22/') AND (SELECT goes_ahead FROM repair)
