-- uses: grid_sheets
SELECT DISTINCT employee_id, total_absent, total_leave FROM grid_sheets WHERE selection = 'all'
