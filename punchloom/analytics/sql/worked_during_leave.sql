-- uses: attendance_days
SELECT person_id, leave_start, leave_end, leave_type_id,
    count(DISTINCT shift_date) AS worked_days, sum(worked_minutes)::BIGINT AS worked_minutes,
    min(shift_date) AS first_worked, max(shift_date) AS last_worked
FROM (SELECT DISTINCT * FROM leave_periods)
JOIN (SELECT DISTINCT person_id, employee_id FROM employees) USING (person_id)
JOIN attendance_days USING (employee_id)
WHERE state = 'worked' AND shift_date BETWEEN leave_start AND leave_end
GROUP BY ALL
