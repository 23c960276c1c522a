-- uses: grid_sheets
SELECT DISTINCT employee_id, COLUMNS('^\d\d$') FROM grid_sheets WHERE selection = 'all'
