SELECT listing_id, price, snapshot_date FROM stg_listings WHERE NOT price > 0
