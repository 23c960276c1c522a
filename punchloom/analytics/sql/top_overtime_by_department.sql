-- uses: measured_days
WITH earners AS (
    SELECT department, month_start, employee_id, sum(overtime)::BIGINT AS overtime_minutes
    FROM measured_days
    GROUP BY ALL
    HAVING overtime_minutes > 0
)
SELECT department, month_start,
    row_number() OVER (peers ORDER BY overtime_minutes DESC, employee_id)::INTEGER AS place,
    employee_id, overtime_minutes,
    overtime_minutes / sum(overtime_minutes) OVER peers AS department_share
FROM earners
WINDOW peers AS (PARTITION BY department, month_start)
QUALIFY place <= 10
