-- uses: punch_pauses
SELECT employee_id, min(punched_at) AS session_start, max(punched_at) AS session_end,
    sum(copies)::BIGINT AS punch_rows
FROM (
    SELECT *, count(*) FILTER (pause > to_hours(11))
        OVER (PARTITION BY employee_id ORDER BY punched_at) AS session_no
    FROM punch_pauses)
GROUP BY employee_id, session_no
