-- Shift facts with their arrival, departure, status codes and durations as text.
-- uses: facts_by_reading
WITH texts AS (
    SELECT *,
        [left(printf('%02d', m // 60), 2) || printf(':%02d', m % 60) FOR m IN [
            net_micros // 60000000, regular_minutes, holiday_minutes, weekly_off_minutes,
            regular_minutes + holiday_minutes + weekly_off_minutes, excess_minutes]] AS clock,
        abs(epoch_us(first_punch) - epoch_us(expected_in))
            - abs(epoch_us(first_punch) - epoch_us(expected_out)) AS lean,
        CASE shift WHEN 'HOLIDAY' THEN 'H' WHEN 'WEEKLY OFF' THEN 'W' END AS rest_code
    FROM facts_by_reading
)
SELECT *,
    clock[1] AS duration, clock[2] AS regular_ot, clock[3] AS holiday_ot,
    clock[4] AS weekly_off_ot, clock[5] AS total_ot, clock[6] AS excess_ot,
    if(punch_count >= 2 OR lean <= 0, first_punch, NULL) AS actual_in,
    if(punch_count >= 2 OR lean > 0, last_punch, NULL) AS actual_out,
    coalesce(rest_code, ['A', 'MP'][punch_count + 1], 'P') AS grid_code,
    if(rest_day AND punch_count > 0, 'P', grid_code) AS calendar_code,
    coalesce(MAP {'H': 'Public Holiday', 'W': 'Weekly Off', 'A': 'Absent'}[grid_code], 'OK')
        AS day_type
FROM texts
