-- uses: attendance_days
WITH breaks AS (
    SELECT employee_id, min(shift_date) AS first_date, max(shift_date) AS last_date,
        count(*) AS rest_days
    FROM (
        SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY shift_date)::INTEGER AS n
        FROM attendance_days WHERE state = 'rest')
    GROUP BY employee_id, shift_date - n
)
SELECT r.*, b.state AS state_before, a.state AS state_after
FROM breaks r
JOIN attendance_days b ON b.employee_id = r.employee_id AND b.shift_date = first_date - 1
JOIN attendance_days a ON a.employee_id = r.employee_id AND a.shift_date = last_date + 1
WHERE b.state IN ('absent', 'leave') AND a.state IN ('absent', 'leave')
