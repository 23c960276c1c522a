-- uses: punch_window
SELECT p.*,
    CASE WHEN p.employee_id IS NULL OR punched_at IS NULL THEN 'incomplete'
         WHEN NOT EXISTS (SELECT 1 FROM employees e WHERE e.employee_id = p.employee_id)
             THEN 'unknown_badge'
         WHEN NOT EXISTS (
             SELECT 1 FROM roster r
             WHERE r.employee_id = p.employee_id AND r.shift_date = punched_at::DATE)
             THEN 'not_rostered'
         ELSE 'outside_window' END AS reason
FROM punches p
ANTI JOIN (SELECT * FROM punch_window SEMI JOIN employees USING (employee_id)) w
    ON w.employee_id = p.employee_id AND punched_at BETWEEN window_start AND window_end
