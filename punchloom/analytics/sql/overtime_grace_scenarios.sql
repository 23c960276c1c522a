-- uses: shift_facts
WITH shifts AS (
    SELECT DISTINCT employee_id, shift_date, shift, expected_in, expected_out, last_punch
    FROM shift_facts
    WHERE shift_date < DATE '2025-06-25' AND last_punch > first_punch
        AND shift NOT IN ('HOLIDAY', 'WEEKLY OFF')
), scenarios AS (
    SELECT *,
        greatest(epoch_us(last_punch) - epoch_us(expected_out + to_minutes(grace_minutes)), 0)
            // 60000000 AS overtime
    FROM shifts, (VALUES (0), (15), (30), (60)) g (grace_minutes)
)
SELECT trim(upper(shift), ' ') AS shift_code, grace_minutes, count(*) AS shifts,
    count(*) FILTER (overtime > 0) AS overtime_shifts,
    count(DISTINCT employee_id) FILTER (overtime > 0) AS badges,
    sum(overtime)::BIGINT AS overtime_minutes
FROM scenarios
GROUP BY ALL
