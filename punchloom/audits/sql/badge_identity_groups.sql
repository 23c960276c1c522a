WITH RECURSIVE holders AS (
    SELECT DISTINCT person_id, employee_id FROM employees
    WHERE person_id IS NOT NULL AND employee_id IS NOT NULL
), reached AS (
    SELECT person_id, person_id AS other FROM holders
    UNION
    SELECT r.person_id, b.person_id
    FROM reached r JOIN holders a ON a.person_id = r.other JOIN holders b USING (employee_id)
)
SELECT *, count(DISTINCT person_id) OVER same_group AS persons,
    count(DISTINCT employee_id) OVER same_group AS badges
FROM holders
JOIN (SELECT person_id, min(other) AS group_id FROM reached GROUP BY ALL) USING (person_id)
WINDOW same_group AS (PARTITION BY group_id)
