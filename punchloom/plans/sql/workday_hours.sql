-- uses: sheet_days
SELECT employee_id, person_id, name, shift_date, shift, expected_in, expected_out, punch_count,
    workday_micros AS counted_micros
FROM sheet_days
WHERE reading = 'grid' AND copy_no = 1
