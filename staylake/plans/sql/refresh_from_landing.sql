SELECT relation, earlier.row_count AS rows_before, later.row_count AS rows_after
FROM relation_sizes earlier
JOIN refreshed__relation_sizes later USING (relation)
