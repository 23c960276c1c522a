-- uses: attendance_days, merge_roster_changes
WITH edited AS (
    WITH roster AS (SELECT * EXCLUDE (change_id) FROM merge_roster_changes)
    SELECT * FROM ({{attendance_days}})
)
SELECT employee_id, shift_date,
    CASE WHEN o.state IS NULL THEN 'added' WHEN n.state IS NULL THEN 'removed' ELSE 'changed' END
        AS effect,
    o.state AS old_state, n.state AS new_state,
    o.worked_minutes AS old_worked_minutes, n.worked_minutes AS new_worked_minutes,
    o.regular_ot_minutes + o.holiday_ot_minutes + o.weekly_off_ot_minutes AS old_overtime_minutes,
    n.regular_ot_minutes + n.holiday_ot_minutes + n.weekly_off_ot_minutes AS new_overtime_minutes
FROM attendance_days o FULL JOIN edited n USING (employee_id, shift_date)
WHERE old_state IS DISTINCT FROM new_state
    OR old_worked_minutes != new_worked_minutes OR old_overtime_minutes != new_overtime_minutes
