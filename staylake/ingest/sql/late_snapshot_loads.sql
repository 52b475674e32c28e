WITH loads AS (SELECT * EXCLUDE (_file_row), count(*) AS row_count FROM raw_lineage GROUP BY ALL)
SELECT late.feed, late._source_file, late._loaded_at, late.snapshot_date,
       max(earlier.snapshot_date) AS newest_before, late.row_count,
       (late._loaded_at::DATE - late.snapshot_date)::INT AS days_late
FROM loads late
JOIN loads earlier
    ON earlier.feed = late.feed AND earlier._loaded_at < late._loaded_at
   AND earlier.snapshot_date > late.snapshot_date
GROUP BY ALL
