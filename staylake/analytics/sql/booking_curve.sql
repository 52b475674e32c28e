SELECT snapshot_date, previous_snapshot, date_diff('month', snapshot_date, calendar_date)::INTEGER AS months_ahead,
       count(*) AS nights_compared, count(*) FILTER (was_open) AS open_before,
       count(*) FILTER (was_open AND NOT is_open) AS newly_closed,
       count(*) FILTER (is_open AND NOT was_open) AS reopened,
       newly_closed / nullif(open_before, 0) AS pickup_rate
FROM compared_nights
GROUP BY snapshot_date, previous_snapshot, months_ahead
