-- Amounts are whole tenths of a cent, so that the gap is rounded in integers.
WITH compared AS (
    SELECT listing_id, snapshot_date, price, (price * 1000)::BIGINT AS amount,
           (median(amount) OVER peers)::BIGINT AS middle, count(*) OVER peers AS peer_count
    FROM listing_sightings
    WHERE price IS NOT NULL AND neighbourhood IS NOT NULL AND room_type IS NOT NULL
    WINDOW peers AS (PARTITION BY snapshot_date, neighbourhood, room_type)
)
SELECT compared.listing_id, snapshot_date, listing_key, price,
       (middle * 0.001)::DECIMAL(11, 3) AS peer_median_price, peer_count,
       if(peer_count < 5 OR middle = 0, NULL,
          sign(amount - middle) * sign(middle) * 0.0001
              * ((abs(amount - middle) * 20000 + abs(middle)) // (2 * abs(middle)))
       )::DECIMAL(18, 4) AS price_gap_pct,
       lag(price_gap_pct) OVER (PARTITION BY compared.listing_id ORDER BY snapshot_date) AS previous_gap_pct
FROM compared
ASOF JOIN dim_listing d ON d.listing_id = compared.listing_id AND valid_from <= snapshot_date
