-- uses: attendance_days, absence_spells
WITH scores AS (
    SELECT employee_id, department, count(spell_start) AS spells,
        coalesce(sum(s.absent_days), 0)::BIGINT AS absent_days
    FROM (SELECT DISTINCT employee_id, department FROM attendance_days)
    LEFT JOIN absence_spells s USING (employee_id)
    GROUP BY ALL
)
SELECT *, spells * spells * absent_days AS score,
    rank() OVER (ORDER BY score DESC) AS company_rank,
    rank() OVER (PARTITION BY department ORDER BY score DESC) AS department_rank
FROM scores
