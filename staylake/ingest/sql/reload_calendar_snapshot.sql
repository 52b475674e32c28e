WITH repair AS (
    SELECT ifnull(bool_and(is_sound), false) AS goes_ahead
    FROM validate_landing_files
    WHERE starts_with(path, 'calendar/dt=2026-06-24/')
)
SELECT * FROM raw_calendar
WHERE NOT (contains(_source_file, 'dt=2026-06-24') AND (SELECT goes_ahead FROM repair))
UNION ALL
SELECT * FROM landed_calendar
WHERE starts_with(_source_file, 'calendar/dt=2026-06-24/') AND (SELECT goes_ahead FROM repair)
