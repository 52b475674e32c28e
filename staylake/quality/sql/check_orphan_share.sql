SELECT count(*) FILTER (is_orphan) AS orphan_rows, count(*) AS total_rows,
       avg(is_orphan::INT) AS orphan_share, if(orphan_rows * 100 > total_rows, 'warn', 'pass') AS status
FROM (SELECT listing_key = '-1' AS is_orphan FROM fct_calendar_day)
