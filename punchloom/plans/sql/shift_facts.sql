-- uses: facts_by_reading
SELECT employee_id, person_id, name, shift_date, shift, expected_in, expected_out,
    deduct_break, break_minutes, ot_grace_minutes, punch_count, first_punch, last_punch, net_micros
FROM facts_by_reading
WHERE reading = 'plain'
