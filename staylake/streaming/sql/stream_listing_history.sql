SELECT * FROM dim_listing
