SELECT as_whole(r.id) AS listing_id, r.name AS listing_name,
       r.neighbourhood_cleansed AS neighbourhood, r.room_type, r.property_type,
       as_whole(r.accommodates) AS accommodates, as_whole(r.bedrooms) AS bedrooms,
       as_whole(r.beds) AS beds, as_money(r.price) AS price,
       as_whole(r.minimum_nights) AS minimum_nights, as_whole(r.availability_365) AS availability_365,
       as_whole(r.number_of_reviews) AS number_of_reviews,
       as_rating(r.review_scores_rating) AS review_scores_rating, as_whole(r.host_id) AS host_id,
       as_snapshot(_source_file) AS snapshot_date, r.license, r.latitude, r.longitude, r.amenities,
       _source_file, _file_row, _loaded_at
FROM raw_listings r
WHERE (as_whole(r.id) IS NULL) = (r.id IS NULL)
  AND (as_whole(r.host_id) IS NULL) = (r.host_id IS NULL)
