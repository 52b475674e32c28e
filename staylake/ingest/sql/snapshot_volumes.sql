WITH files AS (
    SELECT feed, snapshot_date, count(*) AS n, count(DISTINCT _file_row) AS records,
           count(DISTINCT _loaded_at) AS loads
    FROM raw_lineage
    WHERE snapshot_date IS NOT NULL
    GROUP BY feed, snapshot_date, _source_file
), sizes AS (
    SELECT feed, snapshot_date, count(*) AS file_count, count(*) FILTER (loads > 1) AS reloaded_files,
           sum(n)::BIGINT AS row_count, sum(records)::BIGINT AS record_count,
           coalesce(max(count(*)) OVER (in_order ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
                    lead(count(*)) OVER in_order, count(*)) AS expected_files,
           lag(sum(records)) OVER in_order AS previous
    FROM files
    GROUP BY feed, snapshot_date
    WINDOW in_order AS (PARTITION BY feed ORDER BY snapshot_date)
)
SELECT * EXCLUDE (previous), record_count / previous - 1 AS growth,
       concat_ws(', ', if(reloaded_files > 0, 'files loaded twice', NULL),
                 if(file_count < expected_files, 'files missing', NULL),
                 if(5 * record_count < 4 * previous, 'records fell', NULL),
                 if(5 * record_count > 6 * previous, 'records rose', NULL)) AS reasons,
       reasons <> '' AS is_unusual
FROM sizes
