SELECT employee_id, shift_date, shift, expected_in, expected_out FROM roster
