-- uses: daily_rows
SELECT * EXCLUDE (leave_rank), count(*) OVER () AS total_records
FROM daily_rows
WHERE shift_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30' AND name ILIKE '%AR%'
ORDER BY 3, 1, 2, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15
LIMIT 1000 OFFSET 20
