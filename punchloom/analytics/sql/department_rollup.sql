-- uses: measured_days
SELECT ['department_month', 'department', 'month', 'total'][grouping(department, month_start) + 1]
        AS grain,
    department, month_start, count(DISTINCT employee_id) AS headcount,
    count(*) FILTER (due) AS due_days, count(*) FILTER (absent) AS absent_days,
    absent_days / nullif(due_days, 0) AS absence_rate,
    sum(worked_minutes)::BIGINT AS worked_minutes, sum(overtime)::BIGINT AS overtime_minutes
FROM measured_days
GROUP BY CUBE (department, month_start)
HAVING count(*) > 0
