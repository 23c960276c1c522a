-- uses: sheets
SELECT employee_id, name, daily_attendance, non_leave_hours AS total_hours,
    total_absent, total_leave, total_count
FROM sheets
WHERE reading = 'calendar' AND selection = '2025-06 1_0'
ORDER BY employee_id, name
LIMIT 50
