SELECT person_id, leave_start, leave_end, leave_type_id FROM leave_periods
