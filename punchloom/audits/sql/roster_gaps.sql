WITH gaps AS (
    SELECT employee_id, shift_date + 1 AS gap_start,
        lead(shift_date) OVER (PARTITION BY employee_id ORDER BY shift_date) - 1 AS gap_end
    FROM (SELECT DISTINCT employee_id, shift_date FROM roster WHERE employee_id IS NOT NULL)
    QUALIFY gap_end >= gap_start
)
SELECT g.*, (gap_end - gap_start + 1)::INTEGER AS gap_days, count(punched_at) AS punch_rows
FROM gaps g
LEFT JOIN punches p
    ON p.employee_id = g.employee_id AND punched_at::DATE BETWEEN gap_start AND gap_end
GROUP BY ALL
