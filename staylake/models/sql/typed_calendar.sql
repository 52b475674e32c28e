SELECT *
FROM (
    SELECT as_whole(r.listing_id) AS listing_id, as_day(r.date) AS calendar_date,
           r.available = 't' AS is_available, as_money(r.price) AS price,
           as_whole(r.minimum_nights) AS minimum_nights, as_whole(r.maximum_nights) AS maximum_nights,
           as_snapshot(_source_file) AS snapshot_date, _source_file, _file_row, _loaded_at,
           r.listing_id AS id_text, r.date AS date_text
    FROM raw_calendar r
)
WHERE (listing_id IS NULL) = (id_text IS NULL) AND (calendar_date IS NULL) = (date_text IS NULL)
