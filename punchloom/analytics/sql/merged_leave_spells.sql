WITH booked AS (
    SELECT person_id, leave_start,
        leave_start + unnest(range(leave_end - leave_start + 1))::INTEGER AS leave_day
    FROM leave_periods
    WHERE person_id IS NOT NULL AND leave_start <= leave_end
), numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY person_id ORDER BY leave_day)::INTEGER AS n
    FROM booked
)
SELECT person_id, min(leave_day) AS spell_start, max(leave_day) AS spell_end,
    count(DISTINCT leave_day)::INTEGER AS calendar_days,
    count(*) FILTER (leave_day = leave_start) AS periods,
    count(*) - calendar_days AS repeated_days
FROM numbered
GROUP BY person_id, leave_day - n
