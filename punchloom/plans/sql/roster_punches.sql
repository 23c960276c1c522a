-- Every roster row, repeats included, beside every punch in its window.
-- uses: punch_window
SELECT w.*, p.punched_at
FROM punch_window w
LEFT JOIN punches p
    ON p.employee_id = w.employee_id AND p.punched_at BETWEEN w.window_start AND w.window_end
