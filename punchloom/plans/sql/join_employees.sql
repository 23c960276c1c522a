SELECT employee_id, person_id, name, shift_date, shift, expected_in, expected_out
FROM roster JOIN employees USING (employee_id)
