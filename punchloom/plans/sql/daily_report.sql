-- uses: daily_rows
SELECT * EXCLUDE (leave_rank), count(*) OVER () AS total_records FROM daily_rows
