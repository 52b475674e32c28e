WITH cells AS (
    SELECT listing_id, valid_from, valid_to,
           unnest(['neighbourhood', 'room_type', 'property_type', 'accommodates', 'bedrooms', 'beds',
                   'minimum_nights']) AS attribute,
           unnest([neighbourhood, room_type, property_type, accommodates::TEXT, bedrooms::TEXT, beds::TEXT,
                   minimum_nights::TEXT]) AS value
    FROM dim_listing
)
SELECT listing_id, newer.valid_from AS changed_on, attribute, older.value AS old_value,
       newer.value AS new_value, (newer.valid_from - older.valid_from)::INT AS days_since_previous
FROM cells older
JOIN cells newer USING (listing_id, attribute)
WHERE older.valid_to = newer.valid_from AND older.value IS DISTINCT FROM newer.value
