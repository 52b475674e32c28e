WITH due AS (
    SELECT feed, snapshot_date, count(*) AS n_shifted FROM shifted_files GROUP BY ALL
), dropped AS (
    SELECT due.feed, due.snapshot_date, _source_file AS path, max(_file_row) AS last_record
    FROM due JOIN raw_lineage r ON r.feed = due.feed AND contains(_source_file, 'dt=' || due.snapshot_date)
    GROUP BY ALL
), taken AS (
    SELECT due.feed, snapshot_date, path, is_sound, record_count
    FROM due JOIN validate_landing_files ON starts_with(path, due.feed || '/dt=' || snapshot_date || '/')
)
SELECT feed, snapshot_date, n_shifted AS shifted_files, count(*) FILTER (is_sound) AS sound_files,
       count(*) FILTER (NOT is_sound) AS broken_files, count(path) - count(is_sound) AS missing_files,
       count(*) FILTER (record_count < last_record) AS short_files,
       bool_and((record_count >= ifnull(last_record, 0)) IS TRUE) AS can_reload
FROM due
LEFT JOIN (SELECT * FROM dropped FULL JOIN taken USING (feed, snapshot_date, path)) USING (feed, snapshot_date)
GROUP BY ALL
