SELECT person_id, employee_id, name, department, manager_id FROM employees
