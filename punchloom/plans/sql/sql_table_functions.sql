-- uses: daily_rows, sheets
SELECT 'daily' AS report, employee_id, name, shift_date, duration AS hours_text, total_rows
FROM (
    SELECT *, count(*) OVER () AS total_rows FROM daily_rows WHERE shift ILIKE '%n_ght%'
    ORDER BY 3, 1, 2, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15 LIMIT 1000)
UNION ALL
SELECT 'grid', employee_id, name, NULL, all_hours, NULL
FROM sheets WHERE reading = 'grid' AND selection = '2025-06'
UNION ALL (
    SELECT 'paged', employee_id, name, NULL, workday_hours, total_count
    FROM sheets WHERE reading = 'grid' AND selection = '2025-06 ar'
    ORDER BY employee_id, name LIMIT 10)
UNION ALL (
    SELECT 'calendar', employee_id, name, NULL, non_leave_hours, total_count
    FROM sheets WHERE reading = 'calendar' AND selection = 'pay period'
    ORDER BY employee_id, name LIMIT 50)
