WITH calendars AS (
    SELECT listing_id, snapshot_date,
           count(*) FILTER (is_available AND calendar_date - snapshot_date BETWEEN 0 AND 364) AS found_nights,
           count(is_available) FILTER (calendar_date - snapshot_date BETWEEN 0 AND 364) AS nights_covered
    FROM calendar_nights
    GROUP BY ALL
)
SELECT listing_id, snapshot_date, availability_365 AS stated_nights, found_nights, nights_covered,
       CASE WHEN stated_nights = found_nights THEN 'match'
            WHEN stated_nights < found_nights OR stated_nights > 365 - (nights_covered - found_nights) THEN 'differs'
            WHEN stated_nights > found_nights THEN 'short calendar'
            WHEN found_nights IS NULL THEN 'no calendar' ELSE 'not stated' END AS verdict
FROM listing_sightings
LEFT JOIN calendars USING (listing_id, snapshot_date)
