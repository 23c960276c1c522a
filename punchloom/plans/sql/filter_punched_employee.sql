-- uses: shift_facts
SELECT employee_id, person_id, name, shift_date, shift, expected_in, expected_out, punch_count
FROM shift_facts
WHERE employee_id = '1007' AND punch_count > 0
