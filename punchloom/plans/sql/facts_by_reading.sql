-- Shift facts under each way in which a report reads them.
-- uses: roster_punches
WITH readings (reading, by_grace, by_break_flag, only_closed_days, only_coded_shifts) AS (
    VALUES ('plain', true, false, false, false),
           ('daily', true, false, true, false),
           ('excess', true, true, false, false),
           ('grid', false, false, false, false),
           ('calendar', false, false, false, true)
), combinations AS (
    SELECT reading, employee_id, person_id, name, shift_date, shift, expected_in, expected_out,
        deduct_break, break_minutes,
        if(by_grace, ot_grace_minutes, NULL) AS ot_grace_minutes,
        if(by_break_flag, break_time_applied, NULL) AS break_time_applied,
        if((NOT only_closed_days OR shift_date < DATE '2025-06-25')
           AND (NOT only_coded_shifts OR shift IS NOT NULL), punched_at, NULL) AS punched_at
    FROM roster_punches
    JOIN employees USING (employee_id)
    LEFT JOIN shift_policies ON trim(upper(shift), ' ') = trim(upper(shift_code), ' '), readings
), tallies AS (
    SELECT * EXCLUDE (punched_at),
        count(punched_at) AS punch_count,
        min(punched_at) AS first_punch,
        max(punched_at) AS last_punch
    FROM combinations
    GROUP BY ALL
)
SELECT *,
    coalesce(shift IN ('HOLIDAY', 'WEEKLY OFF'), false) AS rest_day,
    if(punch_count >= 2, epoch_us(last_punch) - epoch_us(first_punch), NULL) AS span,
    coalesce(break_minutes, 0)::BIGINT * 60000000 AS break_micros,
    if(span IS NULL, NULL, greatest(span - if(deduct_break, break_micros, 0), 0)) AS net_micros,
    punch_count >= 2 AND shift IS NOT NULL AND NOT rest_day AS earns_regular,
    epoch_us(last_punch) - epoch_us(expected_out + to_minutes(coalesce(ot_grace_minutes, 0)))
        AS past_grace,
    span - if(break_time_applied, break_micros, 0)
        - (epoch_us(expected_out) - epoch_us(expected_in)) AS past_plan,
    if(earns_regular AND past_grace > 0, past_grace // 60000000, 0) AS regular_minutes,
    if(earns_regular AND past_plan > 0, past_plan // 60000000, 0) AS excess_minutes,
    if(shift = 'HOLIDAY', coalesce(span // 60000000, 0), 0) AS holiday_minutes,
    if(shift = 'WEEKLY OFF', coalesce(span // 60000000, 0), 0) AS weekly_off_minutes
FROM tallies
