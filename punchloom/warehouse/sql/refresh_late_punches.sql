-- uses: attendance_days
WITH in_time AS (
    SELECT * FROM punches WHERE received_at < TIMESTAMP '2025-06-01 00:00:00'
), closed AS (
    WITH punches AS (SELECT * FROM in_time)
    SELECT * FROM ({{attendance_days}}) WHERE shift_date < DATE '2025-06-01'
)
SELECT employee_id, shift_date, o.state AS old_state, n.state AS new_state,
    o.worked_minutes AS old_worked_minutes, n.worked_minutes AS new_worked_minutes,
    o.regular_ot_minutes + o.holiday_ot_minutes + o.weekly_off_ot_minutes AS old_overtime_minutes,
    n.regular_ot_minutes + n.holiday_ot_minutes + n.weekly_off_ot_minutes AS new_overtime_minutes
FROM closed o JOIN attendance_days n USING (employee_id, shift_date)
WHERE old_state != new_state
    OR old_worked_minutes != new_worked_minutes OR old_overtime_minutes != new_overtime_minutes
    OR o.first_punch IS DISTINCT FROM n.first_punch OR o.last_punch IS DISTINCT FROM n.last_punch
