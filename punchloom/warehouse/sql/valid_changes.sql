SELECT DISTINCT * FROM roster_changes
WHERE change_kind IN ('upsert', 'delete') AND employee_id IS NOT NULL AND shift_date IS NOT NULL
