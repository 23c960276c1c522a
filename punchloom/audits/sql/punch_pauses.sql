-- Each distinct punch time of a badge, with the time since the one before.
SELECT employee_id, punched_at, count(*) AS copies,
    punched_at - lag(punched_at) OVER (PARTITION BY employee_id ORDER BY punched_at) AS pause
FROM punches
WHERE employee_id IS NOT NULL AND punched_at IS NOT NULL
GROUP BY employee_id, punched_at
