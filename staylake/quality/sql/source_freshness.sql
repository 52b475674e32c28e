SELECT feed, max(_loaded_at) AS max_loaded_at,
       (epoch_us(TIMESTAMP '2026-11-05') - epoch_us(max_loaded_at)) / 86400e6 AS age_days,
       CASE WHEN age_days <= 100 THEN 'pass' WHEN age_days <= 130 THEN 'warn' ELSE 'error' END AS status
FROM (VALUES ('calendar'), ('listings'), ('reviews')) feeds (feed)
LEFT JOIN raw_lineage USING (feed)
GROUP BY feed
