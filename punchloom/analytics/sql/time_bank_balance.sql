-- uses: measured_days
WITH RECURSIVE movements AS MATERIALIZED (
    SELECT employee_id, month_start, overtime, overtime - if(absent, 480, 0) AS amount,
        row_number() OVER (PARTITION BY employee_id ORDER BY shift_date) AS n
    FROM measured_days
), bank AS (
    SELECT employee_id, n, amount AS unlimited FROM movements WHERE n = 1
    UNION ALL
    SELECT m.employee_id, m.n, least(greatest(unlimited, 0), 2400) + amount
    FROM bank b JOIN movements m ON m.employee_id = b.employee_id AND m.n = b.n + 1
)
SELECT employee_id, month_start, sum(overtime)::BIGINT AS earned_minutes,
    sum(greatest(unlimited - 2400, 0))::BIGINT AS paid_out_minutes,
    sum(greatest(-unlimited, 0))::BIGINT AS uncovered_minutes,
    least(greatest(arg_max(unlimited, n), 0), 2400) AS closing_minutes
FROM movements JOIN bank USING (employee_id, n)
GROUP BY ALL
