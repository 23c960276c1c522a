WITH badges AS (
    SELECT employee_id, count(held) AS employee_rows, count(DISTINCT person_id) AS persons,
        count(rostered) AS roster_rows, count(punched) AS punch_rows, max(punched_at) AS last_punch
    FROM (
        SELECT employee_id, person_id, true AS held FROM employees
        UNION ALL BY NAME SELECT employee_id, true AS rostered FROM roster
        UNION ALL BY NAME SELECT employee_id, punched_at, true AS punched FROM punches)
    WHERE employee_id IS NOT NULL
    GROUP BY employee_id
)
SELECT *, (
    SELECT min(e.employee_id) FROM employees e
    WHERE employee_rows = 0
        AND ltrim(trim(e.employee_id, ' '), '0') = nullif(ltrim(trim(b.employee_id, ' '), '0'), '')
) AS likely_badge
FROM badges b
