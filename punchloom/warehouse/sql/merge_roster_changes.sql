-- uses: valid_changes
SELECT *, NULL::BIGINT AS change_id
FROM roster ANTI JOIN valid_changes USING (employee_id, shift_date)
UNION ALL
SELECT employee_id, shift_date, shift, expected_in, expected_out, change_id
FROM valid_changes
QUALIFY change_kind = 'upsert' AND 1 = row_number()
    OVER (PARTITION BY employee_id, shift_date ORDER BY changed_at DESC, change_id DESC)
