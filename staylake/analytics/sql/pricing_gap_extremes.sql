WITH once AS (
    SELECT DISTINCT ON (neighbourhood, side, listing_id) *, if(price_gap_pct > 0, 'over', 'under') AS side
    FROM pricing_gap
    WHERE listing_id IS NOT NULL AND price_gap_pct <> 0
    ORDER BY abs(price_gap_pct) DESC, current_price, room_type
)
SELECT neighbourhood, side,
       (row_number() OVER (PARTITION BY neighbourhood, side ORDER BY abs(price_gap_pct) DESC, listing_id))::INT
           AS position,
       listing_id, room_type, current_price, peer_median_price, price_gap_pct
FROM once
QUALIFY position <= 5
