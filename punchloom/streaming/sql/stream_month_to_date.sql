-- uses: grid_sheets
SELECT employee_id, name, workday_hours AS total_hours, total_absent, total_leave
FROM grid_sheets
WHERE selection = '2025-06'
