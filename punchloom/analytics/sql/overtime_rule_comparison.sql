-- uses: facts_by_reading
SELECT employee_id, person_id, date_trunc('month', shift_date)::DATE AS month_start,
    count(*) AS shifts,
    sum(regular_minutes)::BIGINT AS after_shift_minutes,
    sum(f.excess_minutes)::BIGINT AS excess_minutes,
    count(*) FILTER (f.excess_minutes > regular_minutes) AS shifts_gaining,
    count(*) FILTER (f.excess_minutes < regular_minutes) AS shifts_losing
FROM facts_by_reading f
WHERE reading = 'excess' AND earns_regular AND shift_date < DATE '2025-06-25'
GROUP BY ALL
