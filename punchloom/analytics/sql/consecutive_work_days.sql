-- uses: attendance_days
SELECT employee_id, min(shift_date) AS run_start, max(shift_date) AS run_end, count(*) AS run_days,
    count(*) FILTER (NOT working) AS rest_days_worked, sum(worked_minutes)::BIGINT AS worked_minutes
FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY shift_date)::INTEGER AS n
    FROM attendance_days WHERE state IN ('worked', 'missing_punch'))
GROUP BY employee_id, shift_date - n
HAVING run_days >= 7
