-- uses: roster_punches, match_leave
WITH unsettled AS (
    SELECT employee_id, shift_date, shift, expected_in, expected_out, min(punched_at) AS seen_at
    FROM roster_punches SEMI JOIN employees USING (employee_id)
    WHERE coalesce(shift NOT IN ('HOLIDAY', 'WEEKLY OFF'), true) AND shift_date IS NOT NULL
        AND expected_in IS NOT NULL AND window_end < TIMESTAMP '2025-06-25 00:00:00'
    GROUP BY ALL
    HAVING count(DISTINCT punched_at) < 2
)
SELECT * EXCLUDE (seen_at),
    CASE WHEN seen_at IS NULL THEN 'no_show'
         WHEN abs(epoch_us(seen_at) - epoch_us(expected_in))
             <= abs(epoch_us(seen_at) - epoch_us(expected_out)) THEN 'missing_out'
         ELSE 'missing_in' END AS alert,
    seen_at AS punched_at
FROM unsettled u
WHERE seen_at IS NOT NULL OR NOT EXISTS (
    SELECT 1 FROM match_leave l
    WHERE l.employee_id = u.employee_id AND l.shift_date = u.shift_date AND on_leave)
