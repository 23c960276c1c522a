-- uses: daily_rows
SELECT employee_id, name, shift_date, shift, punch_count, status FROM daily_rows
