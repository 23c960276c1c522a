SELECT leave_type_id, person_id, leave_start, leave_end, leave_name
FROM leave_periods LEFT JOIN leave_types USING (leave_type_id)
