WITH scenarios AS (
    SELECT DISTINCT * FROM roster, (VALUES (1), (2), (3), (5), (8)) m (margin_hours)
    WHERE employee_id IS NOT NULL AND shift_date < DATE '2025-06-25'
        AND coalesce(shift NOT IN ('HOLIDAY', 'WEEKLY OFF'), true)
), tallies AS (
    SELECT s.*, count(DISTINCT punched_at) AS times,
        (epoch_us(max(punched_at)) - epoch_us(min(punched_at))) // 60000000 AS span
    FROM scenarios s
    LEFT JOIN punches p ON p.employee_id = s.employee_id
        AND punched_at >= expected_in - to_hours(margin_hours)
        AND punched_at <= expected_out + to_hours(margin_hours)
    GROUP BY ALL
)
SELECT margin_hours, date_trunc('month', shift_date)::DATE AS month_start,
    count(*) FILTER (times = 0) AS no_punch, count(*) FILTER (times = 1) AS one_punch,
    count(*) FILTER (times > 1) AS complete, coalesce(sum(span), 0)::BIGINT AS span_minutes
FROM tallies
GROUP BY ALL
