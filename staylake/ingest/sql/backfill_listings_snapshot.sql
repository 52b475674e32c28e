WITH repair AS (
    SELECT ifnull(bool_and(is_sound), false) AS goes_ahead
    FROM validate_landing_files
    WHERE starts_with(path, 'listings/dt=2025-09-22/')
)
SELECT id, host_id, room_type, price,
       array_to_string(list_transform(payload, lambda v: ifnull(v, '<null>')), chr(31)) AS payload_text,
       _source_file, _file_row, _loaded_at
FROM (SELECT *, list_value(*COLUMNS('^[a-z]')) AS payload FROM raw_listings)
WHERE NOT (contains(_source_file, 'dt=2025-09-22') AND (SELECT goes_ahead FROM repair))
UNION ALL
SELECT * FROM landed_listings
WHERE starts_with(_source_file, 'listings/dt=2025-09-22/') AND (SELECT goes_ahead FROM repair)
