-- uses: measured_days
SELECT employee_id, month_start, department,
    count(*) FILTER (state = 'worked') AS worked_days,
    count(*) FILTER (state = 'missing_punch') AS missing_punch_days,
    count(*) FILTER (state = 'absent') AS absent_days,
    count(*) FILTER (state = 'leave') AS leave_days,
    count(*) FILTER (state = 'rest') AS rest_days,
    sum(worked_minutes)::BIGINT AS worked_minutes,
    sum(regular_ot_minutes)::BIGINT AS regular_ot_minutes,
    sum(holiday_ot_minutes)::BIGINT AS holiday_ot_minutes,
    sum(weekly_off_ot_minutes)::BIGINT AS weekly_off_ot_minutes
FROM measured_days
GROUP BY ALL
