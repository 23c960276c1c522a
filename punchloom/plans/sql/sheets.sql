-- The lines of the monthly reports, for each selection of days that a job makes by default.
-- uses: sheet_days
WITH selected AS (
    SELECT 'all' AS selection, * FROM sheet_days
    UNION ALL
    SELECT strftime(shift_date, '%Y-%m'), * FROM sheet_days
    UNION ALL
    SELECT 'pay period', * FROM sheet_days
    WHERE shift_date BETWEEN DATE '2025-05-15' AND DATE '2025-06-15'
    UNION ALL
    SELECT '2025-06 ' || term, sheet_days.* FROM sheet_days, (VALUES ('ar'), ('1_0')) t (term)
    WHERE strftime(shift_date, '%Y-%m') = '2025-06'
        AND (name ILIKE '%' || term || '%' OR employee_id ILIKE '%' || term || '%')
), by_day AS (
    SELECT selection, reading, employee_id, map_from_entries(list((day_no, cell))) AS day_cells
    FROM (
        SELECT selection, reading, employee_id, day(shift_date) AS day_no, max(cell) AS cell
        FROM selected WHERE shift_date IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
), by_date AS (
    SELECT selection, reading, employee_id,
        '{' || string_agg(printf('"%s":"%s"', shift_date::VARCHAR, cell), ',' ORDER BY shift_date)
            || '}' AS daily_attendance
    FROM (
        SELECT selection, reading, employee_id, shift_date, max(cell) AS cell
        FROM selected WHERE shift_date IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
), totals AS (
    SELECT selection, reading, employee_id,
        (sum(all_micros) // 60000000)::BIGINT AS all_minutes,
        (sum(workday_micros) // 60000000)::BIGINT AS workday_minutes,
        (sum(non_leave_micros) // 60000000)::BIGINT AS non_leave_minutes,
        count(*) FILTER (cell IN ('Absent', 'A'))::INTEGER AS total_absent,
        count(*) FILTER (cell IN ('Leave', 'L'))::INTEGER AS total_leave
    FROM selected
    GROUP BY ALL
)
SELECT *,
    printf('%d:%02d', all_minutes // 60, all_minutes % 60) AS all_hours,
    printf('%d:%02d', workday_minutes // 60, workday_minutes % 60) AS workday_hours,
    printf('%d:%02d', non_leave_minutes // 60, non_leave_minutes % 60) AS non_leave_hours,
    count(*) OVER (PARTITION BY selection, reading)::INTEGER AS total_count
FROM (SELECT DISTINCT selection, reading, employee_id, name FROM selected)
JOIN totals USING (selection, reading, employee_id)
LEFT JOIN by_day USING (selection, reading, employee_id)
LEFT JOIN by_date USING (selection, reading, employee_id)
