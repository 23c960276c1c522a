-- uses: daily_rows
SELECT * EXCLUDE (leave_rank), count(*) OVER () AS total_records
FROM daily_rows
WHERE employee_id = '1007' AND punch_count > 0
ORDER BY 3, 1, 2, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15
LIMIT 1000
