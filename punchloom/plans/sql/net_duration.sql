-- uses: described_facts
SELECT employee_id, person_id, name, shift_date, shift, expected_in, expected_out, punch_count,
    net_micros, duration
FROM described_facts
WHERE reading = 'plain'
