WITH seen AS (
    SELECT *, max(punched_at) OVER (PARTITION BY employee_id) AS last_punch
    FROM punches
    WHERE employee_id IS NOT NULL AND punched_at <= received_at
)
SELECT employee_id, last_punch,
    min(terminal_id) FILTER (punched_at = last_punch) AS terminal_id,
    max(punched_at) FILTER (punched_at < last_punch) AS previous_punch,
    count(DISTINCT punched_at) FILTER (punched_at::DATE = last_punch::DATE) AS punches_that_day
FROM seen
GROUP BY employee_id, last_punch
