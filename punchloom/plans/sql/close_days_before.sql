-- uses: punch_window
SELECT * REPLACE (if(shift_date < DATE '2025-06-25', window_start, NULL) AS window_start)
FROM punch_window
