-- The day table with the measures that the analyses share.
-- uses: attendance_days
SELECT *,
    date_trunc('month', shift_date)::DATE AS month_start,
    regular_ot_minutes + holiday_ot_minutes + weekly_off_ot_minutes AS overtime,
    working AND state != 'leave' AS due,
    state = 'absent' AS absent
FROM attendance_days
