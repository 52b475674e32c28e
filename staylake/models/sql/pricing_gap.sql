-- Amounts are whole tenths of a cent, so that the gap is rounded in integers.
WITH newest AS (
    SELECT *, (price * 1000)::BIGINT AS amount
    FROM stg_listings
    QUALIFY snapshot_date = max(snapshot_date) OVER ()
), compared AS (
    SELECT *, (median(amount) OVER peers)::BIGINT AS middle, count(*) OVER peers AS peer_count
    FROM newest
    WHERE price IS NOT NULL AND neighbourhood IS NOT NULL AND room_type IS NOT NULL
    WINDOW peers AS (PARTITION BY neighbourhood, room_type)
)
SELECT listing_id,
       (SELECT listing_key FROM dim_listing d WHERE d.listing_id = compared.listing_id AND is_current)
           AS listing_key,
       neighbourhood, room_type, price AS current_price,
       (middle * 0.001)::DECIMAL(11, 3) AS peer_median_price, peer_count,
       if(peer_count < 5 OR middle = 0, NULL,
          sign(amount - middle) * sign(middle) * 0.0001
              * ((abs(amount - middle) * 20000 + abs(middle)) // (2 * abs(middle)))
       )::DECIMAL(18, 4) AS price_gap_pct
FROM compared
