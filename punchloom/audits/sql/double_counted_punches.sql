-- uses: punch_shift_matches
SELECT employee_id, punched_at, count(*) AS window_count,
    min(shift_date) AS first_date, max(shift_date) AS last_date
FROM punch_shift_matches
GROUP BY ALL
HAVING window_count >= 2
