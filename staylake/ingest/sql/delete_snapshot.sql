SELECT feed, snapshot_date, count(*) AS rows_before,
       count(*) FILTER (NOT contains(_source_file, 'dt=2025-06-19')) AS rows_after
FROM raw_lineage
GROUP BY ALL
