-- uses: load_clock_uploads
WITH badges AS (
    SELECT employee_id FROM (
        SELECT employee_id, shift_date AS seen FROM roster
        UNION ALL SELECT employee_id, shift_date FROM roster_changes
        UNION ALL SELECT employee_id, received_at::DATE FROM punches
        UNION ALL SELECT employee_id, received_at::DATE
            FROM load_clock_uploads JOIN clock_uploads USING (upload_id))
    WHERE employee_id IS NOT NULL
    GROUP BY employee_id HAVING max(seen) < DATE '2025-05-01'
), persons AS (
    SELECT person_id FROM employees WHERE person_id IS NOT NULL
    GROUP BY person_id HAVING bool_and((employee_id IN (SELECT * FROM badges)) IS TRUE)
), lines AS (
    SELECT upload_id, trim(split_part(regexp_replace(line, '\r$', ''), chr(9), 1), ' ') AS badge
    FROM (SELECT upload_id, unnest(string_split(file_text, chr(10))) AS line FROM clock_uploads)
), cuts AS (
    SELECT upload_id, count(*) AS cut FROM lines
    WHERE badge != '' AND badge IN (SELECT * FROM badges) GROUP BY upload_id
), fates AS (
    SELECT 'employees' AS table_name, employee_id IN (SELECT * FROM badges) AS removed,
        manager_id IN (SELECT * FROM persons) AS changed, 0 AS cut FROM employees
    UNION ALL SELECT 'roster', employee_id IN (SELECT * FROM badges), false, 0 FROM roster
    UNION ALL SELECT 'roster_changes', employee_id IN (SELECT * FROM badges), false, 0
        FROM roster_changes
    UNION ALL SELECT 'punches', employee_id IN (SELECT * FROM badges), false, 0 FROM punches
    UNION ALL SELECT 'leave_periods', person_id IN (SELECT * FROM persons), false, 0
        FROM leave_periods
    UNION ALL SELECT 'clock_uploads', false, cut > 0, coalesce(cut, 0)
        FROM clock_uploads LEFT JOIN cuts USING (upload_id)
)
SELECT table_name,
    count(cut) FILTER (removed IS NOT TRUE) AS kept_rows,
    count(cut) FILTER (removed) AS removed_rows,
    count(cut) FILTER (changed AND removed IS NOT TRUE) AS changed_rows,
    coalesce(sum(cut), 0)::BIGINT AS removed_lines
FROM (VALUES ('employees'), ('roster'), ('roster_changes'), ('punches'), ('leave_periods'),
    ('clock_uploads')) AS listed (table_name)
LEFT JOIN fates USING (table_name)
GROUP BY table_name
