SELECT terminal_id, date_trunc('hour', punched_at) AS hour_start, count(*) AS punch_rows,
    count(DISTINCT employee_id) AS badges,
    count(*) FILTER (received_at > punched_at + to_hours(1)) AS late_rows
FROM punches
WHERE terminal_id IS NOT NULL AND punched_at IS NOT NULL
GROUP BY 1, 2
