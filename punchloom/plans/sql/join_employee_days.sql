-- uses: grid_sheets
SELECT employee_id, name, all_hours AS total_hours FROM grid_sheets WHERE selection = 'all'
