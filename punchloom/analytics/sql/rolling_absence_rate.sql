-- uses: measured_days
SELECT p.department, p.shift_date,
    count(*) FILTER (due) AS due_days,
    count(*) FILTER (absent) AS absent_days,
    count(DISTINCT employee_id) FILTER (absent) AS absent_badges,
    absent_days / nullif(due_days, 0) AS absence_rate
FROM (SELECT DISTINCT department, shift_date FROM measured_days) p
JOIN measured_days d
    ON d.department = p.department AND d.shift_date BETWEEN p.shift_date - 27 AND p.shift_date
GROUP BY p.department, p.shift_date
