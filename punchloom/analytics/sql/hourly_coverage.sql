-- uses: facts_by_reading, badge_departments
WITH closed AS (
    SELECT * FROM facts_by_reading WHERE reading = 'plain' AND shift_date < DATE '2025-06-25'
), spans AS (
    SELECT employee_id, true AS is_plan, expected_in AS starts, expected_out AS ends
    FROM closed WHERE NOT rest_day
    UNION
    SELECT employee_id, false, first_punch, last_punch FROM closed
), hours AS (
    SELECT employee_id, date_trunc('hour', starts) + to_hours(n) AS hour_at,
        bool_or(is_plan) AS due, bool_or(NOT is_plan) AS there
    FROM spans, range(38) t (n)
    WHERE ends <= starts + to_hours(36) AND hour_at >= starts AND hour_at < ends
    GROUP BY ALL
)
SELECT department, hour_at, count(*) FILTER (due) AS planned, count(*) FILTER (there) AS present,
    count(*) FILTER (due AND NOT there) AS missing, count(*) FILTER (there AND NOT due) AS unplanned
FROM hours JOIN badge_departments USING (employee_id)
GROUP BY ALL
