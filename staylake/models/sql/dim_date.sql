WITH horizon AS (
    SELECT greatest(DATE '2026-11-05', max(last_load_time)::DATE) + 400 AS stop FROM load_log
), days AS (
    SELECT unnest(range(DATE '2010-01-01', stop, INTERVAL 1 DAY))::DATE AS d FROM horizon
)
SELECT d AS date_day, year(d)::INT AS year, quarter(d)::INT AS quarter, month(d)::INT AS month_num,
       monthname(d) AS month_name, (isodow(d) % 7)::INT AS day_of_week, isodow(d) > 5 AS is_weekend
FROM days
