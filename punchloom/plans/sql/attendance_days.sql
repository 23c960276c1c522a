-- uses: facts_by_reading, badge_departments
WITH shifts AS (
    SELECT employee_id, shift_date, shift, expected_in, expected_out, rest_day,
        bool_or(EXISTS (
            SELECT 1 FROM leave_periods l
            WHERE l.person_id = f.person_id AND shift_date BETWEEN leave_start AND leave_end
        )) AS covered,
        min(first_punch) AS earliest, max(last_punch) AS latest,
        max(coalesce(net_micros // 60000000, 0)) AS worked,
        max(regular_minutes) AS regular,
        max(holiday_minutes) AS holiday,
        max(weekly_off_minutes) AS weekly_off
    FROM facts_by_reading f
    WHERE reading = 'plain' AND shift_date < DATE '2025-06-25'
    GROUP BY employee_id, shift_date, shift, expected_in, expected_out, rest_day
)
SELECT employee_id, shift_date, department,
    bool_or(NOT rest_day) AS working,
    bool_or(covered) AS on_leave,
    min(expected_in) FILTER (NOT rest_day) AS planned_in,
    max(expected_out) FILTER (NOT rest_day) AS planned_out,
    min(earliest) AS first_punch,
    max(latest) AS last_punch,
    CASE WHEN last_punch > first_punch THEN 'worked'
         WHEN NOT working THEN 'rest'
         WHEN first_punch IS NOT NULL THEN 'missing_punch'
         WHEN on_leave THEN 'leave'
         ELSE 'absent' END AS state,
    sum(worked)::BIGINT AS worked_minutes,
    sum(regular)::BIGINT AS regular_ot_minutes,
    sum(holiday)::BIGINT AS holiday_ot_minutes,
    sum(weekly_off)::BIGINT AS weekly_off_ot_minutes
FROM shifts JOIN badge_departments USING (employee_id)
GROUP BY employee_id, shift_date, department
