SELECT row_number() OVER (ORDER BY count(*) DESC, room_type NULLS LAST) AS position, room_type,
       count(*) AS n_records
FROM raw_listings
WHERE contains(_source_file, 'dt=2025-09-22')
GROUP BY room_type
