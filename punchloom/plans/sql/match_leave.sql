-- uses: join_employees
SELECT s.*, leave_start, leave_end, leave_type_id, leave_start IS NOT NULL AS on_leave
FROM join_employees s
LEFT JOIN leave_periods l
    ON l.person_id = s.person_id AND shift_date BETWEEN leave_start AND leave_end
