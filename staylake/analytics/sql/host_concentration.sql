WITH shares AS (
    SELECT snapshot_date, neighbourhood, room_type, host_id, count(*) AS listings,
           listings / sum(listings) OVER (PARTITION BY snapshot_date, neighbourhood, room_type) AS share
    FROM listing_sightings
    WHERE host_id IS NOT NULL AND neighbourhood IS NOT NULL AND room_type IS NOT NULL
    GROUP BY snapshot_date, neighbourhood, room_type, host_id
)
SELECT snapshot_date, neighbourhood, room_type, sum(listings)::BIGINT AS listing_count, count(*) AS host_count,
       first(host_id ORDER BY listings DESC, host_id) AS top_host_id, max(share) AS top_host_share,
       sum(share * share) AS concentration
FROM shares
GROUP BY ALL
