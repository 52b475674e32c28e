SELECT table_name, file_name, count(_loaded_at) AS raw_rows, count(DISTINCT _loaded_at) AS raw_loads,
       count(load_id) AS logged_loads, ifnull(sum(row_count), 0)::BIGINT AS logged_rows,
       CASE WHEN logged_loads = 0 THEN 'not logged' WHEN raw_rows <> logged_rows THEN 'count differs'
            WHEN raw_loads > 1 THEN 'loaded again' ELSE 'ok' END AS verdict
FROM (
    SELECT upper(feed) AS table_name, _source_file AS file_name, _loaded_at FROM raw_lineage
    UNION ALL BY NAME
    SELECT * FROM load_log WHERE status = 'Loaded'
)
GROUP BY table_name, file_name
