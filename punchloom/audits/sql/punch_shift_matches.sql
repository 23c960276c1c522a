-- uses: punch_window
SELECT employee_id, shift_date, shift, expected_in, expected_out, punched_at, count(*) AS copies,
    row_number() OVER (same_shift ORDER BY punched_at)::INTEGER AS punch_no,
    CASE WHEN count(*) OVER same_shift = 1 THEN 'only'
         WHEN punched_at = min(punched_at) OVER same_shift THEN 'first'
         WHEN punched_at = max(punched_at) OVER same_shift THEN 'last'
         ELSE 'middle' END AS punch_role
FROM (SELECT DISTINCT * FROM punch_window) JOIN punches USING (employee_id)
WHERE punched_at BETWEEN window_start AND window_end
GROUP BY employee_id, shift_date, shift, expected_in, expected_out, punched_at
WINDOW same_shift AS (PARTITION BY employee_id, shift_date, shift, expected_in, expected_out)
