SELECT * FROM roster WHERE employee_id = '1007'
