-- uses: match_leave
WITH leave_days AS (
    SELECT person_id, shift_date,
        first(leave_type_id ORDER BY leave_start, leave_type_id) AS leave_type_id,
        bool_and(coalesce(shift IN ('HOLIDAY', 'WEEKLY OFF'), false)) AS rest_day
    FROM match_leave
    WHERE on_leave
    GROUP BY person_id, shift_date
)
SELECT date_trunc('month', shift_date)::DATE AS month_start, leave_type_id, leave_name,
    count(DISTINCT person_id) AS persons,
    count(*) FILTER (NOT rest_day) AS working_days,
    count(*) FILTER (rest_day) AS rest_days
FROM leave_days
LEFT JOIN (SELECT leave_type_id, min(leave_name) AS leave_name FROM leave_types GROUP BY ALL)
    USING (leave_type_id)
GROUP BY ALL
