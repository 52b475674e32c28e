SELECT snapshot_date, neighbourhood, room_type, count(*) AS priced_rows, quantile_disc(price, 0.25) AS p25,
       quantile_disc(price, 0.5) AS p50, quantile_disc(price, 0.75) AS p75
FROM fct_calendar_day
JOIN dim_listing USING (listing_key)
WHERE price IS NOT NULL AND neighbourhood IS NOT NULL AND room_type IS NOT NULL
GROUP BY ALL
