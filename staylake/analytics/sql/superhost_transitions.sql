WITH transitions AS (
    SELECT newer.*, (SELECT count(*) FROM listing_sightings s
                     WHERE s.host_id = newer.host_id AND s.snapshot_date = newer.valid_from) AS listings
    FROM dim_host newer
    JOIN dim_host older ON older.host_id = newer.host_id AND older.valid_to = newer.valid_from
    WHERE newer.is_superhost <> older.is_superhost
)
SELECT valid_from AS snapshot_date, if(is_superhost, 'gained', 'lost') AS change, count(*) AS host_count,
       sum(listings)::BIGINT AS listing_count, avg(host_response_rate) AS avg_response_rate
FROM transitions
GROUP BY ALL
