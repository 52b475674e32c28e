SELECT room_type, count(*) AS n_records
FROM stg_listings
WHERE room_type NOT IN ('Entire home/apt', 'Private room', 'Shared room', 'Hotel room')
GROUP BY ALL
