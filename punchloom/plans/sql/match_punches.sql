-- uses: punch_window
WITH windows AS (
    SELECT * EXCLUDE (window_start, window_end), count(*) AS copies, window_start, window_end
    FROM punch_window
    GROUP BY ALL
)
SELECT w.*, p.punched_at
FROM windows w
LEFT JOIN punches p
    ON p.employee_id = w.employee_id AND p.punched_at BETWEEN w.window_start AND w.window_end
