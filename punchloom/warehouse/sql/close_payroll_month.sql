-- uses: merge_roster_changes, merge_clock_uploads
WITH all_taps AS (
    SELECT * FROM punches UNION ALL SELECT * FROM merge_clock_uploads
), bursts AS (
    WITH punches AS (SELECT * FROM all_taps)
    SELECT employee_id, punched_at FROM ({{collapse_double_taps}})
), edited AS (
    SELECT * EXCLUDE (change_id) FROM merge_roster_changes
), sheet AS (
    WITH punches AS (SELECT * FROM bursts), roster AS (SELECT * FROM edited)
    SELECT * FROM ({{payroll_timesheet}}) WHERE month_start = DATE '2025-05-01'
), strays AS (
    WITH punches AS (SELECT * FROM bursts), roster AS (SELECT * FROM edited)
    SELECT employee_id, count(*) AS stray_punches FROM ({{unmatched_punches}})
    WHERE punched_at::DATE BETWEEN DATE '2025-05-01' AND DATE '2025-05-31'
    GROUP BY employee_id
)
SELECT DATE '2025-05-01' AS month_start, employee_id,
    coalesce(worked_days, 0) AS worked_days,
    coalesce(missing_punch_days, 0) AS missing_punch_days,
    coalesce(absent_days, 0) AS absent_days,
    coalesce(leave_days, 0) AS leave_days,
    coalesce(rest_days, 0) AS rest_days,
    coalesce(worked_minutes, 0) AS worked_minutes,
    coalesce(regular_ot_minutes, 0) AS regular_ot_minutes,
    coalesce(holiday_ot_minutes, 0) AS holiday_ot_minutes,
    coalesce(weekly_off_ot_minutes, 0) AS weekly_off_ot_minutes,
    coalesce(stray_punches, 0) AS unmatched_punches,
    coalesce(sheet.missing_punch_days, 0) = 0 AND stray_punches IS NULL AS ready
FROM sheet FULL JOIN strays USING (employee_id)
