-- uses: buddy_punch_pairs
WITH RECURSIVE links AS MATERIALIZED (
    SELECT badge_a AS employee_id, badge_b AS other FROM buddy_punch_pairs
    UNION ALL
    SELECT badge_b, badge_a FROM buddy_punch_pairs
), reached AS (
    SELECT * FROM links
    UNION
    SELECT r.employee_id, l.other FROM reached r JOIN links l ON l.employee_id = r.other
)
SELECT employee_id, min(other) AS group_badge, count(*) AS group_size, partners
FROM reached
JOIN (SELECT employee_id, count(*) AS partners FROM links GROUP BY ALL) USING (employee_id)
GROUP BY ALL
