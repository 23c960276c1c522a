-- uses: attendance_days
WITH worked AS (
    SELECT * FROM attendance_days WHERE state = 'worked' AND working
), centres AS (
    SELECT employee_id, median(worked_minutes::DOUBLE) AS median_minutes
    FROM worked GROUP BY ALL HAVING count(*) >= 20
), spreads AS (
    SELECT employee_id, median_minutes,
        median(abs(worked_minutes - median_minutes)) AS spread_minutes
    FROM worked JOIN centres USING (employee_id) GROUP BY employee_id, median_minutes
)
SELECT employee_id, shift_date, worked_minutes, median_minutes, spread_minutes,
    if(worked_minutes > median_minutes, 'long', 'short') AS direction
FROM worked JOIN spreads USING (employee_id)
WHERE abs(worked_minutes - median_minutes) > 60
    AND abs(worked_minutes - median_minutes) > 5 * spread_minutes
