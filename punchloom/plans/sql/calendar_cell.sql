-- uses: sheet_days
SELECT employee_id, person_id, name, shift_date, shift, expected_in, expected_out, punch_count,
    cell
FROM sheet_days
WHERE reading = 'calendar' AND copy_no = 1
