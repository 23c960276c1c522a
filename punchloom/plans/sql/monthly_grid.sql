-- uses: grid_sheets
SELECT employee_id, name, COLUMNS('^\d\d$'), all_hours AS total_hours, total_absent, total_leave
FROM grid_sheets
WHERE selection = '2025-06'
