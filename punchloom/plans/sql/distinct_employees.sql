-- uses: join_employees
SELECT DISTINCT employee_id, name FROM join_employees
