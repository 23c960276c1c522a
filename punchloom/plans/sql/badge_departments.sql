SELECT employee_id, coalesce(min(department), 'Unassigned') AS department
FROM employees
GROUP BY employee_id
