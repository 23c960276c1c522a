SELECT *, (SELECT count(*) FROM leave_periods p WHERE p.leave_type_id = t.leave_type_id) AS periods
FROM leave_types t
