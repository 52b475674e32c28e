SELECT review_rate, count(*) AS total_rows,
       count(*) FILTER (occupancy NOT BETWEEN 0 AND 0.7) AS out_of_bounds,
       count(*) - count(occupancy) AS null_rows,
       count(*) FILTER (abs(occupancy - 0.7) <= 1e-9) AS capped_rows,
       min(occupancy) AS min_occupancy, max(occupancy) AS max_occupancy,
       if(out_of_bounds > 0, 'error', 'pass') AS status
FROM (SELECT review_rate, e.est_occupancy AS occupancy FROM est_occupancy e)
GROUP BY review_rate
