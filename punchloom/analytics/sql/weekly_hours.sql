-- uses: attendance_days
WITH weeks AS (
    SELECT employee_id, date_trunc('week', shift_date)::DATE AS week_start,
        count(*) FILTER (state = 'worked') AS worked_days,
        sum(worked_minutes)::BIGINT AS worked_minutes
    FROM attendance_days
    GROUP BY ALL
)
SELECT w.*, sum(r.worked_minutes) / 4 AS average_minutes,
    sum(r.worked_minutes) > 4 * 2880 AS over_limit
FROM weeks w
JOIN weeks r
    ON r.employee_id = w.employee_id AND r.week_start BETWEEN w.week_start - 21 AND w.week_start
GROUP BY ALL
