-- A version is an island of successive snapshots that agree in all tracked attributes.
WITH islands AS (
    SELECT *, (is_superhost, host_response_time, host_response_rate, host_acceptance_rate,
               host_listings_count, is_identity_verified) AS state,
           lead(snapshot_date) OVER seen AS next_seen,
           row_number() OVER seen
               - row_number() OVER (PARTITION BY host_id, state ORDER BY snapshot_date) AS island
    FROM stg_hosts
    WHERE snapshot_date IS NOT NULL
    WINDOW seen AS (PARTITION BY host_id ORDER BY snapshot_date)
)
SELECT md5(host_id || '-' || snapshot_date) AS host_key,
       * EXCLUDE (snapshot_date, state, next_seen, island),
       snapshot_date AS valid_from, arg_max_null(next_seen, snapshot_date) OVER version AS valid_to,
       valid_to IS NULL AS is_current
FROM islands
WINDOW version AS (PARTITION BY host_id, state, island)
QUALIFY snapshot_date = min(snapshot_date) OVER version
UNION ALL BY NAME
SELECT '-1' AS host_key, 'Unknown' AS host_name, DATE '1900-01-01' AS valid_from, true AS is_current
