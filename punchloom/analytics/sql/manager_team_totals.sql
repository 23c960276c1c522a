-- uses: measured_days
WITH RECURSIVE steps AS (
    SELECT DISTINCT person_id, manager_id FROM employees WHERE person_id != manager_id
), chains AS (
    SELECT person_id, manager_id, [person_id, manager_id] AS chain FROM steps
    UNION ALL
    SELECT c.person_id, s.manager_id, list_append(chain, s.manager_id)
    FROM chains c JOIN steps s ON s.person_id = c.manager_id
    WHERE NOT list_contains(chain, s.manager_id)
), members AS (
    SELECT manager_id, person_id, min(len(chain)) - 1 AS distance FROM chains GROUP BY ALL
), totals AS (
    SELECT manager_id, count(*) FILTER (absent) AS absences, sum(overtime) AS minutes
    FROM (SELECT DISTINCT m.manager_id, employee_id FROM members m JOIN employees USING (person_id))
    JOIN measured_days USING (employee_id)
    GROUP BY ALL
)
SELECT manager_id, count(*) AS team_size, count(*) FILTER (distance = 1) AS direct_reports,
    max(distance)::INTEGER AS depth, coalesce(max(absences), 0) AS absent_days,
    coalesce(max(minutes), 0)::BIGINT AS overtime_minutes
FROM members LEFT JOIN totals USING (manager_id)
GROUP BY manager_id
