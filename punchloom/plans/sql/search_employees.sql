SELECT * FROM employees WHERE name ILIKE '%ar%' OR employee_id ILIKE '%ar%'
