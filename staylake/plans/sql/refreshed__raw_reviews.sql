SELECT * FROM raw_reviews UNION ALL SELECT * FROM stream_load_reviews
