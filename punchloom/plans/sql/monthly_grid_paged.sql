-- uses: grid_sheets
SELECT employee_id, name, COLUMNS('^\d\d$'), workday_hours AS total_hours,
    total_absent, total_leave, total_count
FROM grid_sheets
WHERE selection = '2025-06'
ORDER BY employee_id, name
LIMIT 50
