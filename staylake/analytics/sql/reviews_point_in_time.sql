SELECT review_id, r.listing_id, review_date, ifnull(listing_key, '-1') AS listing_key, s.host_id,
       ifnull(host_key, '-1') AS host_key
FROM fct_reviews r
ASOF LEFT JOIN dim_listing l ON l.listing_id = r.listing_id AND l.valid_from <= review_date
ASOF LEFT JOIN listing_sightings s ON s.listing_id = r.listing_id AND s.snapshot_date <= review_date
ASOF LEFT JOIN dim_host h ON h.host_id = s.host_id AND h.valid_from <= review_date
