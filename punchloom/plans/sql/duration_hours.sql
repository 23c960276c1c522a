-- uses: described_facts
SELECT employee_id, person_id, name, shift_date, shift, expected_in, expected_out, punch_count,
    ((net_micros // 3600000) * 0.001)::DECIMAL(12, 2) AS duration_hours
FROM described_facts
WHERE reading = 'plain'
