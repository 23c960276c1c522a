-- uses: valid_changes
WITH kept AS (
    SELECT * FROM valid_changes
    QUALIFY change_id = max(change_id) OVER (PARTITION BY employee_id, shift_date, changed_at)
)
SELECT change_id, employee_id, shift_date, shift, expected_in, expected_out,
    row_number() OVER (PARTITION BY employee_id, shift_date ORDER BY changed_at)::INTEGER
        AS version_no,
    changed_at AS valid_from,
    (SELECT min(n.changed_at) FROM kept n
     WHERE n.employee_id = k.employee_id AND n.shift_date = k.shift_date
        AND n.changed_at > k.changed_at) AS valid_to
FROM kept k
WHERE change_kind = 'upsert'
