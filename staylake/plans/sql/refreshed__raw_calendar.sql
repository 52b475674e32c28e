-- New files of the reloaded snapshot are left out here, because the reload brings them.
SELECT * FROM reload_calendar_snapshot
UNION ALL
SELECT * FROM stream_load_calendar
WHERE NOT contains(_source_file, 'dt=2026-06-24')
   OR (SELECT bool_and(is_sound) FROM validate_landing_files
       WHERE starts_with(path, 'calendar/dt=2026-06-24/')) IS NOT TRUE
