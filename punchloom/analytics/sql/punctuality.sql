-- uses: measured_days
SELECT employee_id, month_start, count(*) AS days_measured,
    count(*) FILTER (late >= 1) AS late_days, sum(late)::BIGINT AS late_minutes,
    max(late) AS worst_late_minutes,
    count(*) FILTER (early >= 1) AS early_days, sum(early)::BIGINT AS early_minutes
FROM (
    SELECT *,
        greatest(epoch_us(first_punch) - epoch_us(planned_in), 0) // 60000000 AS late,
        greatest(epoch_us(planned_out) - epoch_us(last_punch), 0) // 60000000 AS early
    FROM measured_days
    WHERE state = 'worked' AND planned_in IS NOT NULL AND planned_out IS NOT NULL)
GROUP BY ALL
