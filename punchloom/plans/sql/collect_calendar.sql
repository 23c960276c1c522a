-- uses: sheets
SELECT DISTINCT employee_id, daily_attendance
FROM sheets
WHERE reading = 'calendar' AND selection = 'all' AND daily_attendance IS NOT NULL
