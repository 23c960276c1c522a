-- The rows of the daily report. Among those of one fact, leave_rank 1 has the prevailing leave.
-- uses: described_facts
WITH facts AS (
    SELECT *, row_number() OVER () AS fact_id FROM described_facts WHERE reading = 'daily'
)
SELECT employee_id, name, shift_date, shift, expected_in, expected_out, actual_in, actual_out,
    punch_count::INTEGER AS punch_count, duration,
    CASE grid_code
        WHEN 'A' THEN if(leave_start IS NULL, 'Absent', 'Leave - ' || leave_name)
        WHEN 'MP' THEN if(lean <= 0, 'Missing punch-out', 'Missing punch-in')
        WHEN 'P' THEN if(net_micros < 702000000, 'Very short session',
                         if(net_micros >= 57618000000, 'Very long session', 'OK'))
        ELSE day_type
    END AS status,
    regular_ot, holiday_ot, weekly_off_ot, total_ot,
    row_number() OVER (PARTITION BY fact_id ORDER BY leave_start, l.leave_type_id, leave_name)
        AS leave_rank
FROM facts f
LEFT JOIN leave_periods l
    ON l.person_id = f.person_id AND shift_date BETWEEN leave_start AND leave_end
LEFT JOIN leave_types t ON t.leave_type_id = l.leave_type_id
