SELECT listing_id, neighbourhood FROM dim_listing WHERE is_current
