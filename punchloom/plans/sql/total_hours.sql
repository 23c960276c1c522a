-- uses: join_employee_days
SELECT DISTINCT employee_id, total_hours FROM join_employee_days
