-- uses: distinct_employees
SELECT * FROM distinct_employees ORDER BY employee_id, name LIMIT 50
