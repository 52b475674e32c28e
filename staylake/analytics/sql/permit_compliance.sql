WITH judged AS (
    SELECT *, ifnull(minimum_nights, 0) < 30 AS is_short, ifnull(trim(license, ' '), '') = '' AS is_blank,
           count(DISTINCT host_id) OVER (PARTITION BY snapshot_date, permit) AS holders
    FROM licensed_sightings
)
SELECT snapshot_date, neighbourhood, count(*) AS listings, count(*) FILTER (NOT is_short) AS long_stay,
       count(*) FILTER (is_short AND permit IS NOT NULL AND holders > 1) AS shared_permit,
       count(*) FILTER (is_short AND permit IS NOT NULL AND holders <= 1) AS own_permit,
       count(*) FILTER (is_short AND permit IS NULL AND NOT is_blank) AS claims_exemption,
       count(*) FILTER (is_short AND is_blank) AS unlicensed,
       avg(is_blank::INTEGER) FILTER (is_short) AS unlicensed_share
FROM judged
GROUP BY snapshot_date, neighbourhood
