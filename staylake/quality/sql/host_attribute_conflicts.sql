WITH cells AS (
    SELECT host_id, snapshot_date, _file_row, _source_file, _loaded_at,
           unnest(['is_superhost', 'host_response_time', 'host_response_rate', 'host_acceptance_rate',
                   'host_listings_count', 'is_identity_verified']) AS attribute,
           unnest([is_superhost::TEXT, host_response_time, host_response_rate::TEXT, host_acceptance_rate::TEXT,
                   host_listings_count::TEXT, is_identity_verified::TEXT]) AS value
    FROM typed_hosts
    WHERE snapshot_date IS NOT NULL
), judged AS (
    SELECT *, first_value(value) OVER (
        PARTITION BY host_id, snapshot_date, attribute ORDER BY _file_row, _source_file, _loaded_at) AS kept
    FROM cells
)
SELECT host_id, snapshot_date, attribute, count(DISTINCT [value]) AS distinct_values, count(*) AS host_rows,
       count(*) FILTER (value IS DISTINCT FROM kept) AS differing_rows
FROM judged
GROUP BY ALL
HAVING differing_rows > 0
