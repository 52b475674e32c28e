SELECT snapshot_date, year(calendar_date)::INT AS year, month(calendar_date)::INT AS month_num,
       isodow(calendar_date) > 5 AS is_weekend, is_superhost, count(*) AS row_count,
       count(*) FILTER (is_available) AS available_rows, count(price) AS priced_rows,
       (median((price * 1000)::BIGINT)::BIGINT * 0.001)::DECIMAL(11, 3) AS median_price
FROM fct_calendar_day
JOIN dim_host USING (host_key)
WHERE snapshot_date IS NOT NULL AND calendar_date BETWEEN DATE '2010-01-01' AND DATE '2027-12-09'
GROUP BY ALL
