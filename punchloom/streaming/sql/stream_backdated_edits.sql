-- uses: valid_changes
SELECT change_id, employee_id, shift_date, change_kind, changed_at,
    count(DISTINCT punched_at) AS earlier_punches, min(punched_at) AS first_punch
FROM valid_changes JOIN punches USING (employee_id)
WHERE punched_at::DATE = shift_date AND punched_at < changed_at
GROUP BY ALL
